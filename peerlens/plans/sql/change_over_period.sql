SELECT
    country_code, indicator_code,
    min(year) AS first_year, max(year) AS last_year,
    arg_min_null(value, year) AS start_value, arg_max_null(value, year) AS end_value,
    end_value - start_value AS absolute_change,
    absolute_change / nullif(start_value, 0) * 100 AS percent_change
FROM cells
GROUP BY country_code, indicator_code
