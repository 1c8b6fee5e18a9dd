SELECT
    indicator_code,
    focus.early AS focus_2013, focus.late AS focus_2024,
    peers.early AS peer_2013, peers.late AS peer_2024,
    focus.change AS focus_change, peers.change AS peer_change
FROM anchors focus
JOIN anchors peers USING (indicator_code)
WHERE focus.subject = 'focus' AND peers.subject = 'peers'
