WITH trends AS (
    SELECT
        indicator_code, subject,
        ['improving', 'flat', 'worsening'][sense * sign(change) + 2] AS trend
    FROM anchors
    LEFT JOIN senses USING (indicator_code)
)
SELECT
    indicator_code, year,
    focus_value - peer_mean AS gap,
    concat(CASE WHEN round(gap, 2) > 0 THEN '+' END, round(gap, 2), ' ', gap_unit) AS gap_text,
    coalesce((SELECT trim(country_name, ' ') FROM dim_country WHERE country_code = 'PL'), 'PL')
        || [' below EU-27 average', ' at EU-27 average level', ' above EU-27 average'][sign(gap) + 2]
        AS description,
    ['better', 'level', 'worse'][sense * sign(gap) + 2] AS standing,
    focus.trend AS focus_trend,
    peers.trend AS peer_trend
FROM yearly_means
JOIN trends focus USING (indicator_code)
JOIN trends peers USING (indicator_code)
LEFT JOIN senses USING (indicator_code)
LEFT JOIN dim_indicator USING (indicator_code)
WHERE gap IS NOT NULL AND focus.subject = 'focus' AND peers.subject = 'peers'
