SELECT
    country_code, country_name, is_eu27, is_aggregate, year,
    indicator_code, indicator_name, unit, value
FROM fact
NATURAL JOIN dim_country
NATURAL JOIN dim_indicator
