SELECT
    indicator_code, year,
    exact_mean(of_focus) AS focus_value, exact_mean(of_member) AS peer_mean,
    focus_value - peer_mean AS gap
FROM (
    SELECT
        *,
        CASE WHEN country_code = 'PL' THEN value END AS of_focus,
        CASE WHEN country_code IN (SELECT country_code FROM members) THEN value END AS of_member
    FROM downloaded_fact
)
GROUP BY indicator_code, year
