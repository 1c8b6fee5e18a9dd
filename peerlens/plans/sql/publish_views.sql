SELECT view_name, indicator_code, count(*) AS row_count
FROM (
    SELECT 'focus_gap_to_peer_mean' AS view_name, indicator_code
    FROM fact SEMI JOIN member_values USING (indicator_code, year)
    WHERE country_code = 'PL'
    UNION ALL
    SELECT 'yoy_change', indicator_code FROM cells
    UNION ALL
    SELECT 'country_rankings', indicator_code FROM fact WHERE country_code <> 'EU27_2020'
    UNION ALL
    SELECT 'change_over_period', indicator_code FROM cells GROUP BY country_code, indicator_code
    UNION ALL
    SELECT 'trend_index', indicator_code
    FROM cells
    QUALIFY bool_or(year = 2013 AND value <> 0) OVER (PARTITION BY country_code, indicator_code)
    UNION ALL
    SELECT 'cagr', indicator_code
    FROM valued_cells
    GROUP BY country_code, indicator_code
    HAVING count(*) > 1 AND arg_min(value, year) > 0 AND arg_max(value, year) >= 0
    UNION ALL
    SELECT 'flat_mart', indicator_code FROM fact NATURAL JOIN dim_country NATURAL JOIN dim_indicator
)
GROUP BY ALL
