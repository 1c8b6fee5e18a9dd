SELECT
    indicator_code, period,
    exact_mean(of_focus) AS focus_value, exact_mean(of_member) AS peer_mean,
    focus_value - peer_mean AS gap,
    count(DISTINCT country_code) FILTER (of_member IS NOT NULL) AS member_count
FROM period_rows
GROUP BY indicator_code, period
