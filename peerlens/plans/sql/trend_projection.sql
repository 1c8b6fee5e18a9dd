-- Exact sums over whole thousandths, with x counted from 2030.
WITH sums AS (
    SELECT
        country_code, indicator_code,
        count(*) AS n, sum(x) AS sx, sum(y) AS sy,
        n * sum(x * x) - sx * sx AS xx,
        n * sum(x * y) - sx * sy AS xy,
        n * sum(y * y) - sy * sy AS yy
    FROM (SELECT *, year::HUGEINT - 2030 AS x, (value * 1000)::HUGEINT AS y FROM member_values)
    GROUP BY country_code, indicator_code
    HAVING n >= 3
)
SELECT
    country_code, indicator_code,
    n::INTEGER AS year_count,
    xy / xx / 1000 AS slope,
    (sy * xx - sx * xy) / (n * xx) / 1000 AS projected_2030,
    xy * xy / nullif(xx * yy, 0) AS r_squared
FROM sums
