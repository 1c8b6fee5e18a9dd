WITH sections AS (
    SELECT
        indicator_code, year,
        count(*) AS n, list(value ORDER BY value) AS sorted, exact_mean(value) AS mean,
        CASE WHEN n > 1 AND count(DISTINCT value) = 1 THEN 0 ELSE stddev_samp(value) END AS std_dev
    FROM member_values
    GROUP BY indicator_code, year
),
quartiles AS (
    SELECT
        *,
        [
            (
                sorted[1 + quarters // 4] * (4 - quarters % 4)
                + sorted[1 + (quarters + 3) // 4] * (quarters % 4)
            ) * 0.25
            FOR quarters IN [n - 1, 2 * (n - 1), 3 * (n - 1)]
        ]::DECIMAL(14, 5)[] AS q
    FROM sections
)
SELECT
    indicator_code, year, n AS member_count,
    sorted[1] AS min_value, q[1] AS q1, q[2] AS median, q[3] AS q3, sorted[n] AS max_value,
    mean, std_dev
FROM quartiles
