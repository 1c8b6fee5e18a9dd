WITH cards AS (
    SELECT
        indicator_code, year,
        unnest(['focus', 'peers', 'gap']) AS subject,
        unnest([focus_value, peer_mean, focus_value - peer_mean]) AS number
    FROM yearly_means
    WHERE focus_value IS NOT NULL AND peer_mean IS NOT NULL
)
SELECT
    indicator_code, year, subject AS card,
    concat(
        CASE WHEN card = 'gap' AND number > 0 THEN '+' END,
        round(number, 2),
        ' ',
        CASE WHEN card = 'gap' AND display_unit = '%' THEN 'p.p.' ELSE display_unit END
    ) AS value_text,
    abs(change) || '%' AS change_text,
    CASE WHEN (card = 'gap' AND number <= 0) OR change < 0 THEN '↓' ELSE '↑' END AS arrow,
    CASE arrow WHEN '↓' THEN '#2E7D32' ELSE '#C0392B' END AS colour
FROM cards
LEFT JOIN anchors USING (indicator_code, subject)
LEFT JOIN dim_indicator USING (indicator_code)
