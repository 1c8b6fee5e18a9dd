WITH closest AS (
    SELECT
        own.country_code, indicator_code, year,
        min({
            distance: abs(own.value - other.value), code: other.country_code, value: other.value
        }) AS best
    FROM member_values own
    JOIN member_values other USING (indicator_code, year)
    WHERE own.country_code <> other.country_code
    GROUP BY ALL
)
SELECT
    member_values.*,
    best.code AS nearest_code, best.value AS nearest_value, best.distance AS distance
FROM member_values
NATURAL LEFT JOIN closest
