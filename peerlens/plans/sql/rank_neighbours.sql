WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY indicator_code, year ORDER BY sense * value, country_code)
            AS place
    FROM directed_values
)
SELECT
    indicator_code, year,
    (other.place - focus.place)::INTEGER AS place_offset,
    other.place, other.country_code, other.value,
    other.value - focus.value AS difference
FROM placed focus
JOIN placed other USING (indicator_code, year)
WHERE focus.country_code = 'PL' AND abs(place_offset) <= 3
