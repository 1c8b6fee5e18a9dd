SELECT
    dataset,
    coalesce(pieces[1] || ',' || pieces[2] || ',' || pieces[3], 'malformed') AS series,
    pieces[1] AS freq, pieces[2] AS item, pieces[3] AS unit,
    count(*) AS line_count,
    count(DISTINCT pieces[4]) AS geo_count,
    count(DISTINCT country_code) AS known_geo_count
FROM (
    SELECT
        dataset,
        CASE WHEN len(string_split(raw_key, ',')) = 4 THEN string_split(raw_key, ',') END AS pieces
    FROM staged_lines
)
LEFT JOIN dim_country ON country_code = pieces[4]
GROUP BY ALL
