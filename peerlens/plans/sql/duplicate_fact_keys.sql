SELECT
    country_code, indicator_code, year,
    count(*) AS row_count,
    count(DISTINCT coalesce(value::VARCHAR, 'null')) AS variant_count,
    min(value) AS min_value, max(value) AS max_value,
    variant_count > 1 AS conflicting
FROM fact
GROUP BY country_code, indicator_code, year
HAVING row_count > 1
