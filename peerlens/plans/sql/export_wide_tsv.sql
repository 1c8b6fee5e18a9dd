WITH grid AS (
    SELECT DISTINCT country_code, indicator_code, range AS year
    FROM fact, range(2013, 2025)
    WHERE fact.year BETWEEN 2013 AND 2024
)
SELECT
    country_code, indicator_code,
    indicator_code || ',' || country_code
        || string_agg(chr(9) || coalesce(value::VARCHAR, ':'), '' ORDER BY year) AS line
FROM grid
LEFT JOIN cells USING (country_code, indicator_code, year)
GROUP BY country_code, indicator_code
