SELECT country_code, year, indicator_code, max(value) AS value, count(*) AS source_rows
FROM fact
GROUP BY ALL
