WITH counted AS (
    SELECT
        file_id,
        [trim(heading, ' ' || chr(13)) FOR heading IN header.fields[2:]] AS headings,
        count(line.fields) AS data_lines,
        count(*) FILTER (len(line.fields) < len(header.fields)) AS short_lines,
        count(*) FILTER (len(line.fields) > len(header.fields)) AS long_lines
    FROM tsv_files
    LEFT JOIN (SELECT * FROM file_lines WHERE line_no = 1) header USING (file_id)
    LEFT JOIN (
        SELECT * FROM file_lines WHERE line_no > 1 AND regexp_matches(text, '[^ \t\r]')
    ) line USING (file_id)
    GROUP BY file_id, header.fields
)
SELECT
    file_id,
    CASE
        WHEN content IS NULL OR content = '' THEN 'empty'
        WHEN headings <> range(2013, 2025)::VARCHAR[] THEN 'wrong_years'
        WHEN data_lines = 0 THEN 'no_data'
        WHEN short_lines > 0 OR long_lines > 0 THEN 'ragged'
        ELSE 'ok'
    END AS status,
    data_lines, short_lines, long_lines
FROM counted
JOIN tsv_files USING (file_id)
