WITH ranked AS (
    SELECT
        country_code, year, indicator_code, value,
        rank() OVER (PARTITION BY indicator_code, year ORDER BY sense * value) AS member_rank,
        count(*) OVER (PARTITION BY indicator_code, year) AS ranked_count
    FROM directed_values
)
SELECT *, previous_rank - member_rank AS places_gained
FROM ranked
NATURAL LEFT JOIN (
    SELECT country_code, indicator_code, year + 1 AS year, member_rank AS previous_rank FROM ranked
)
