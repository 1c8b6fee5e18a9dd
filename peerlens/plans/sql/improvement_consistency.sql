WITH judged AS (
    SELECT
        *,
        sense * step < 0 AS improves,
        year - row_number() OVER (PARTITION BY country_code, indicator_code, improves ORDER BY year)
            AS run
    FROM steps
    SEMI JOIN members USING (country_code)
    JOIN senses USING (indicator_code)
)
SELECT
    country_code, indicator_code,
    count(*)::INTEGER AS step_count,
    (count(*) FILTER (improves))::INTEGER AS improving_count,
    coalesce(max(run_length) FILTER (improves), 0)::INTEGER AS longest_streak,
    CASE WHEN count(*) > 1 AND count(DISTINCT step) = 1 THEN 0 ELSE stddev_samp(step) END
        AS volatility
FROM (
    SELECT *, count(*) OVER (PARTITION BY country_code, indicator_code, improves, run) AS run_length
    FROM judged
)
GROUP BY country_code, indicator_code
