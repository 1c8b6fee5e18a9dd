WITH year_columns AS (
    SELECT file_id, position, trim(heading, ' ' || chr(13)) AS year
    FROM (
        SELECT file_id, unnest(fields) AS heading, generate_subscripts(fields, 1) AS position
        FROM file_lines
        WHERE line_no = 1
    )
    WHERE position > 1 AND regexp_full_match(year, '[0-9]{4}')
),
observations AS (
    SELECT
        file_id, year,
        string_split(fields[1], ',') AS pieces,
        trim(fields[position], ' ' || chr(13)) AS field,
        regexp_full_match(field, '(-?[0-9]+([.][0-9]+)?|:)( +[a-z]+)?') AS is_valid
    FROM file_lines
    JOIN year_columns USING (file_id)
    WHERE line_no > 1
)
SELECT
    file_id, pieces[1] AS freq, pieces[2] AS item, pieces[3] AS unit, pieces[4] AS geo,
    year::INTEGER AS year,
    CASE WHEN is_valid THEN try_cast(split_part(field, ' ', 1) AS DECIMAL(12, 3)) END AS value,
    CASE WHEN is_valid AND contains(field, ' ') THEN split_part(field, ' ', -1) END AS flag
FROM observations
WHERE len(pieces) = 4 AND pieces[1] <> 'freq'
