WITH gaps AS (
    SELECT *, value - mean AS gap
    FROM member_values
    NATURAL JOIN (
        SELECT indicator_code, year, exact_mean(value) AS mean FROM member_values GROUP BY ALL
    )
    WHERE year BETWEEN 2013 AND 2024
)
SELECT
    country_code, indicator_code,
    max(gap) FILTER (year = 2013) AS gap_2013,
    max(gap) FILTER (year = 2024) AS gap_2024,
    ['closer', 'same', 'further'][sign(abs(gap_2024) - abs(gap_2013)) + 2] AS verdict,
    CASE WHEN bool_and(gap > 0) THEN 'above' WHEN bool_and(gap < 0) THEN 'below' ELSE 'mixed' END
        AS side,
    first(year ORDER BY abs(gap), year) AS closest_year
FROM gaps
SEMI JOIN member_ends USING (country_code, indicator_code)
GROUP BY country_code, indicator_code
