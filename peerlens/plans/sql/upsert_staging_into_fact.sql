SELECT
    country_code, year, indicator_code,
    CASE WHEN staged.year IS NULL THEN stored.value ELSE staged.value END AS value,
    stored.value AS old_value,
    CASE
        WHEN stored.year IS NULL THEN 'inserted'
        WHEN staged.year IS NULL THEN 'kept'
        WHEN staged.value IS DISTINCT FROM stored.value THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM (SELECT * FROM cells WHERE indicator_code IN ('GHG_PC', 'REN_SHARE')) stored
FULL JOIN (
    SELECT country_code, year, indicator_code, max(value) AS value FROM staged_fact GROUP BY ALL
) staged USING (country_code, year, indicator_code)
