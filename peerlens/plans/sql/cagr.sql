WITH spans AS (
    SELECT
        country_code, indicator_code,
        min(year) AS first_year, max(year) AS last_year,
        arg_min(value, year) AS start_value, arg_max(value, year) AS end_value,
        last_year - first_year AS periods
    FROM valued_cells
    GROUP BY country_code, indicator_code
    HAVING periods > 0 AND start_value > 0 AND end_value >= 0
)
SELECT * EXCLUDE (rate), sign(rate) * floor(abs(rate) * 100 + 0.5 + 1e-7) / 100 + 0 AS cagr_percent
FROM (SELECT *, 100 * ((end_value / start_value) ** (1 / periods) - 1) AS rate FROM spans)
