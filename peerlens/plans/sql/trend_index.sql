SELECT
    *,
    round(
        ((value * 1000)::BIGINT * 100000 // (base_value * 1000)::BIGINT) * 0.001, 2
    )::DECIMAL(17, 2) AS trend_index_2013_100
FROM cells
NATURAL JOIN (
    SELECT country_code, indicator_code, value AS base_value
    FROM cells
    WHERE year = 2013 AND value <> 0
)
