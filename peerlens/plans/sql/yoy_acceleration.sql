SELECT
    country_code, indicator_code, late.year,
    late.step AS yoy_change, early.step AS previous_change,
    late.step - early.step AS acceleration,
    ['accelerating', 'steady', 'decelerating'][sense * sign(acceleration) + 2] AS pace
FROM steps early
JOIN steps late USING (country_code, indicator_code)
SEMI JOIN members USING (country_code)
JOIN senses USING (indicator_code)
WHERE late.year = early.year + 1
