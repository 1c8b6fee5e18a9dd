-- The trend insights without their commentary, whose wording is free.
WITH gaps AS (
    SELECT
        indicator_code,
        CASE
            WHEN bool_and(focus_value > peer_mean) THEN 'above'
            WHEN bool_and(focus_value < peer_mean) THEN 'below'
            ELSE 'mixed'
        END AS side
    FROM yearly_means
    WHERE year BETWEEN 2013 AND 2024
    GROUP BY ALL
)
SELECT
    indicator_code, side,
    focus.early - peers.early AS gap_2013,
    focus.late - peers.late AS gap_2024,
    ['narrowed', 'same', 'widened'][sign(abs(gap_2024) - abs(gap_2013)) + 2] AS gap_trend,
    focus.change AS focus_change,
    peers.change AS peer_change,
    ['focus', 'tie', 'peers'][sense * sign(focus_change - peer_change) + 2] AS faster
FROM gaps
JOIN senses USING (indicator_code)
JOIN anchors focus USING (indicator_code)
JOIN anchors peers USING (indicator_code)
WHERE focus.subject = 'focus' AND peers.subject = 'peers'
    AND focus.early > 0 AND peers.early > 0 AND gap_2024 IS NOT NULL
