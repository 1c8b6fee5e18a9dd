WITH moments AS (
    SELECT *, CASE WHEN is_delete THEN 'deleted' ELSE coalesce(value::VARCHAR, 'null') END AS state
    FROM revisions
    QUALIFY revision_id = max(revision_id) OVER (
        PARTITION BY country_code, indicator_code, year, published_at
    )
),
versions AS (
    SELECT *
    FROM moments
    QUALIFY state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY country_code, indicator_code, year ORDER BY published_at
    )
)
SELECT
    revision_id, country_code, year, indicator_code, value,
    published_at AS valid_from,
    lead(published_at) OVER (
        PARTITION BY country_code, indicator_code, year ORDER BY published_at
    ) AS valid_to
FROM versions
QUALIFY NOT is_delete
