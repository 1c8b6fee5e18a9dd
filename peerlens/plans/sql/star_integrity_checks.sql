SELECT *, violations = 0 AS passed
FROM (
    SELECT 'unknown_country' AS rule_name, count(*) AS violations
    FROM fact ANTI JOIN dim_country USING (country_code)
    UNION ALL
    SELECT 'unknown_indicator', count(*) FROM fact ANTI JOIN dim_indicator USING (indicator_code)
    UNION ALL
    SELECT 'year_range', count(*) FROM fact WHERE year < 2013 OR year > 2024
    UNION ALL
    SELECT 'extra_rows', count(*) - (SELECT count(*) FROM cells) FROM fact
    UNION ALL
    SELECT 'share_range', count(*)
    FROM fact
    WHERE indicator_code = 'REN_SHARE' AND (value < 0 OR value > 100)
    UNION ALL
    SELECT 'bad_flags', count(*)
    FROM dim_country
    WHERE concat(is_eu27, '/', is_aggregate) NOT IN ('0/0', '0/1', '1/0')
    UNION ALL
    SELECT 'too_long', count(*)
    FROM dim_country
    WHERE length(country_code) > 10 OR length(country_name) > 60
    UNION ALL
    SELECT 'no_data', count(*) FROM dim_country ANTI JOIN fact USING (country_code)
)
