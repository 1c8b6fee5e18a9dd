WITH RECURSIVE latest AS (SELECT * FROM directed_values WHERE year = 2024),
lagging AS MATERIALIZED (
    SELECT indicator_code, country_code
    FROM latest
    NATURAL JOIN (SELECT indicator_code, exact_mean(value) AS mean FROM latest GROUP BY ALL)
    WHERE sense * value > sense * mean
),
links AS (
    SELECT country_code AS here, neighbour_code AS there FROM country_borders
    UNION
    SELECT neighbour_code, country_code FROM country_borders
),
reached AS (
    SELECT indicator_code, country_code, country_code AS here FROM lagging
    UNION
    SELECT reached.indicator_code, reached.country_code, there
    FROM reached
    JOIN links USING (here)
    JOIN lagging ON lagging.indicator_code = reached.indicator_code AND lagging.country_code = there
)
SELECT indicator_code, country_code, min(here) AS region_code, count(*) AS region_size
FROM reached
GROUP BY ALL
