WITH kept AS (
    SELECT
        selection_id, year, of_focus,
        CASE WHEN coalesce(len(country_codes), 0) = 0 OR list_contains(country_codes, country_code)
            THEN of_member
        END AS of_peer
    FROM report_selections, (SELECT DISTINCT indicator_code FROM fact)
    JOIN tagged_rows USING (indicator_code)
    WHERE (coalesce(len(indicator_codes), 0) = 0 OR list_contains(indicator_codes, indicator_code))
        AND year IN (2013, 2024)
),
means AS (
    SELECT selection_id, year, exact_mean(of_focus) AS focus, exact_mean(of_peer) AS peer
    FROM kept
    GROUP BY ALL
)
SELECT
    selection_id,
    early.focus AS focus_2013, late.focus AS focus_2024,
    early.peer AS peer_2013, late.peer AS peer_2024,
    percent_change(early.focus, late.focus) AS focus_change,
    percent_change(early.peer, late.peer) AS peer_change
FROM report_selections
LEFT JOIN (SELECT * FROM means WHERE year = 2013) early USING (selection_id)
LEFT JOIN (SELECT * FROM means WHERE year = 2024) late USING (selection_id)
