WITH grid AS (
    SELECT country_code, indicator_code, range::INTEGER AS year
    FROM members, dim_indicator, range(2013, 2025)
),
marked AS (
    SELECT
        grid.*, value,
        cells.year IS NOT NULL AS is_reported,
        grid.year - coalesce(max(grid.year) FILTER (value IS NOT NULL) OVER (
            PARTITION BY country_code, indicator_code ORDER BY grid.year
        ), 2012) AS years_since_value
    FROM grid
    LEFT JOIN cells USING (country_code, indicator_code, year)
)
SELECT
    country_code, indicator_code,
    count(value)::INTEGER AS valued_years,
    (count(*) FILTER (is_reported AND value IS NULL))::INTEGER AS null_years,
    (count(*) FILTER (NOT is_reported))::INTEGER AS absent_years,
    min(year) FILTER (value IS NOT NULL) AS first_valued,
    max(year) FILTER (value IS NOT NULL) AS last_valued,
    max(years_since_value) AS longest_gap
FROM marked
GROUP BY ALL
