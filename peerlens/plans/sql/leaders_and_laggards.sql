SELECT
    peer_group, indicator_code, year, side,
    (row_number() OVER (listing ORDER BY turn * sense * value, country_code))::INTEGER AS place,
    country_code, value,
    abs(value - arg_min(value, sense * value) OVER listing) AS distance_to_best
FROM directed_values
JOIN members USING (country_code), (VALUES ('leader', 1), ('laggard', -1)) sides(side, turn)
WHERE peer_group IS NOT NULL
WINDOW listing AS (PARTITION BY peer_group, indicator_code, year, side)
QUALIFY place <= 3
