WITH latest AS (SELECT * FROM member_values WHERE year = 2024),
figures AS (
    SELECT
        country_code, indicator_code, value,
        rank() OVER (PARTITION BY indicator_code ORDER BY value) AS from_lowest,
        rank() OVER (PARTITION BY indicator_code ORDER BY value DESC) AS from_highest,
        value - mean AS gap,
        value - start_value AS change
    FROM latest
    NATURAL JOIN (SELECT indicator_code, exact_mean(value) AS mean FROM latest GROUP BY ALL)
    LEFT JOIN member_ends USING (country_code, indicator_code)
)
SELECT
    country_code, country_name,
    ghg.value AS ghg_value, ghg.from_lowest AS ghg_rank,
    ghg.gap AS ghg_gap, ghg.change AS ghg_change,
    ren.value AS ren_value, ren.from_highest AS ren_rank,
    ren.gap AS ren_gap, ren.change AS ren_change,
    sign(ren_change) - sign(ghg_change) = 2 AS both_improved
FROM members
LEFT JOIN (SELECT * FROM figures WHERE indicator_code = 'GHG_PC') ghg USING (country_code)
LEFT JOIN (SELECT * FROM figures WHERE indicator_code = 'REN_SHARE') ren USING (country_code)
