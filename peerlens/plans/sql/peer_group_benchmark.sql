WITH grouped AS (
    SELECT * FROM directed_values JOIN members USING (country_code) WHERE peer_group IS NOT NULL
)
SELECT
    country_code, year, indicator_code, value, peer_group, group_size, group_mean,
    value - group_mean AS gap,
    rank() OVER (PARTITION BY peer_group, indicator_code, year ORDER BY sense * value) AS group_rank
FROM grouped
NATURAL JOIN (
    SELECT peer_group, indicator_code, year, count(*) AS group_size, exact_mean(value) AS group_mean
    FROM grouped
    GROUP BY ALL
)
