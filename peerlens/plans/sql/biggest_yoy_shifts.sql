SELECT
    country_code, indicator_code,
    first(year ORDER BY step DESC, year) FILTER (step > 0) AS rise_year,
    max(step) FILTER (step > 0) AS biggest_rise,
    first(year ORDER BY step, year) FILTER (step < 0) AS fall_year,
    min(step) FILTER (step < 0) AS biggest_fall
FROM steps
GROUP BY ALL
