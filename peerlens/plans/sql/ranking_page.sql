SELECT
    indicator_code, period, country_code,
    member_mean AS country_value,
    dense_rank() OVER (PARTITION BY indicator_code, period ORDER BY member_mean NULLS LAST)
        AS value_rank,
    CASE direction WHEN 'lower' THEN -member_mean ELSE member_mean END AS sort_value,
    abs(member_mean - max(focus_mean) OVER (PARTITION BY indicator_code, period)) AS distance,
    -distance AS similarity
FROM period_means
LEFT JOIN dim_indicator USING (indicator_code)
QUALIFY member_mean IS NOT NULL
