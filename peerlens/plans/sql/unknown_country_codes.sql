WITH unknown AS (
    SELECT source, code, count(*) AS row_count
    FROM (
        SELECT 'stg_' || dataset AS source, string_split(raw_key, ',')[-1] AS code
        FROM staged_lines
        WHERE raw_key IS NOT NULL
        UNION ALL
        SELECT 'fact_indicator_value', country_code FROM fact
    )
    WHERE code NOT IN (SELECT country_code FROM dim_country)
    GROUP BY ALL
)
SELECT unknown.*, min(country_code) AS likely_code
FROM unknown
LEFT JOIN dim_country
    ON translate(trim(code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    = translate(trim(country_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
GROUP BY ALL
