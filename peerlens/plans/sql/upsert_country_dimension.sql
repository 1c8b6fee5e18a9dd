WITH winners AS (
    SELECT * EXCLUDE (update_id, updated_at)
    FROM country_updates
    WHERE length(country_code) BETWEEN 1 AND 10 AND is_eu27 IN (0, 1) AND is_aggregate IN (0, 1)
    QUALIFY
        row_number() OVER (PARTITION BY country_code ORDER BY updated_at DESC, update_id DESC) = 1
),
changed AS (SELECT * FROM winners EXCEPT SELECT * FROM dim_country)
SELECT *, 'unchanged' AS action FROM dim_country ANTI JOIN changed USING (country_code)
UNION ALL
SELECT *, 'updated' FROM changed SEMI JOIN dim_country USING (country_code)
UNION ALL
SELECT *, 'inserted' FROM changed ANTI JOIN dim_country USING (country_code)
