SELECT cell.*, cell.value - earlier.value AS yoy_change
FROM cells cell
ASOF LEFT JOIN cells earlier
    ON cell.country_code = earlier.country_code
    AND cell.indicator_code = earlier.indicator_code
    AND cell.year > earlier.year
