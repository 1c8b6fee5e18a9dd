SELECT
    revision_id, published_at, country_code, indicator_code, year,
    lag(CASE WHEN is_delete IS NOT TRUE THEN value END) OVER (
        PARTITION BY country_code, indicator_code, year
        ORDER BY published_at NULLS FIRST, revision_id
    ) AS old_value,
    value AS new_value
FROM (SELECT * FROM cells UNION ALL BY NAME SELECT * FROM revisions)
QUALIFY NOT is_delete AND 10 * abs(new_value - old_value) > abs(old_value)
