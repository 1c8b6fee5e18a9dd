WITH editions AS (
    SELECT
        *,
        value - lag(value) OVER (PARTITION BY is_new, country_code, indicator_code ORDER BY year)
            AS yoy
    FROM (
        SELECT false AS is_new, * FROM cells
        UNION ALL BY NAME
        SELECT true AS is_new, * FROM revised_cells
    )
)
SELECT
    country_code, indicator_code, year,
    CASE WHEN old.year IS NULL THEN 'insert' WHEN new.year IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    old.value AS old_value, new.value AS new_value, old.yoy AS old_yoy, new.yoy AS new_yoy
FROM (SELECT * FROM editions WHERE NOT is_new) old
FULL JOIN (SELECT * FROM editions WHERE is_new) new USING (country_code, indicator_code, year)
WHERE change_type <> 'update'
    OR old_value IS DISTINCT FROM new_value
    OR old_yoy IS DISTINCT FROM new_yoy
