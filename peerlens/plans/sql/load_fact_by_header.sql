WITH year_columns AS (
    SELECT file_id, position, trim(heading, ' ' || chr(13)) AS heading_year
    FROM (
        SELECT file_id, unnest(fields) AS heading, generate_subscripts(fields, 1) AS position
        FROM file_lines
        WHERE line_no = 1
    )
    WHERE position > 1 AND regexp_full_match(heading_year, '[0-9]{4}')
),
reports AS (
    SELECT
        country_code, heading_year::INTEGER AS year, indicator_code, file_id, downloaded_at,
        trim(fields[position], ' ' || chr(13)) AS field,
        CASE WHEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?( +[a-z]+)?')
            THEN try_cast(split_part(field, ' ', 1) AS DECIMAL(12, 3))
        END AS value
    FROM (SELECT *, string_split(fields[1], ',') AS pieces FROM file_lines WHERE line_no > 1) line
    JOIN year_columns USING (file_id)
    JOIN dim_country ON country_code = pieces[-1]
    JOIN dim_indicator mapping ON series_item = pieces[2] AND series_unit = pieces[3]
    WHERE len(pieces) >= 4 AND line.dataset IN ('archive', mapping.dataset)
)
SELECT country_code, year, indicator_code, value, file_id
FROM reports
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, indicator_code, year
    ORDER BY downloaded_at DESC, file_id DESC, value DESC NULLS LAST
)
