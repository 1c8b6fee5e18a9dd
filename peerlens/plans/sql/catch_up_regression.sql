WITH points AS (
    SELECT indicator_code, ln(start_value) AS x, ln(end_value / start_value) / 11 AS y
    FROM member_ends
    WHERE start_value > 0 AND end_value > 0
),
lines AS (
    SELECT
        indicator_code,
        count(*) AS member_count, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points
    GROUP BY indicator_code
    HAVING member_count >= 3 AND count(DISTINCT x) > 1
)
SELECT
    lines.*,
    sqrt(sum((y - intercept - slope * x) ** 2) / (count(*) - 2) / regr_sxx(y, x)) AS slope_error
FROM lines
JOIN points USING (indicator_code)
GROUP BY ALL
