SELECT
    dataset, year,
    count(value) FILTER (NOT regexp_matches(field, '[a-z]')) AS clean_count,
    count(value) FILTER (regexp_matches(field, '[a-z]')) AS flagged_count,
    count(*) FILTER (field IS NULL OR regexp_full_match(field, '|\\N|:( +[a-z]+)?'))
        AS missing_count,
    count(*) - clean_count - flagged_count - missing_count AS invalid_count
FROM wide_fields
WHERE file_id IS NULL
GROUP BY dataset, year
