WITH medians AS (
    SELECT *, (median(value::DECIMAL(15, 5)) OVER series)::DECIMAL(13, 4) AS series_median
    FROM valued_cells
    WINDOW series AS (PARTITION BY country_code, indicator_code)
    QUALIFY count(*) OVER series >= 6
)
SELECT
    *,
    median(abs(value - series_median)::DECIMAL(15, 5))
        OVER (PARTITION BY country_code, indicator_code) AS series_mad
FROM medians
QUALIFY series_mad > 0 AND abs(value - series_median) > 10 * series_mad
