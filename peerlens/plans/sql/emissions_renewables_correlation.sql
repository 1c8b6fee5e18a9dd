WITH pairs AS (
    SELECT
        year, ghg.value AS x, ren.value AS y,
        row_number() OVER (PARTITION BY year ORDER BY x) AS x_place,
        row_number() OVER (PARTITION BY year ORDER BY y) AS y_place
    FROM member_values ghg
    JOIN member_values ren USING (country_code, year)
    WHERE ghg.indicator_code = 'GHG_PC' AND ren.indicator_code = 'REN_SHARE'
)
SELECT
    year,
    count(*) AS pair_count,
    CASE WHEN least(count(DISTINCT x), count(DISTINCT y)) > 1 THEN corr(x, y) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(x_rank, y_rank) END AS spearman
FROM (
    SELECT
        *,
        avg(x_place) OVER (PARTITION BY year, x) AS x_rank,
        avg(y_place) OVER (PARTITION BY year, y) AS y_rank
    FROM pairs
)
GROUP BY year
