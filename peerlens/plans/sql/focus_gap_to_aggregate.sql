SELECT *, focus_value - aggregate_value AS gap
FROM (SELECT year, indicator_code, value AS focus_value FROM fact WHERE country_code = 'PL')
NATURAL JOIN (
    SELECT year, indicator_code, value AS aggregate_value FROM fact WHERE country_code = 'EU27_2020'
)
