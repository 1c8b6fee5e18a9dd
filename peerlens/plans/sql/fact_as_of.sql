SELECT country_code, year, indicator_code, value, revision_id
FROM (
    SELECT * FROM cells
    UNION ALL BY NAME
    SELECT * FROM revisions WHERE received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
QUALIFY is_delete IS NOT TRUE AND 1 = row_number() OVER (
    PARTITION BY country_code, indicator_code, year
    ORDER BY published_at DESC NULLS LAST, revision_id DESC
)
