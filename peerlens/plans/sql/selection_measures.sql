WITH kept AS (
    SELECT
        selection_id, of_focus,
        coalesce(len(country_codes), 0) = 0 OR list_contains(country_codes, country_code) AS passes,
        CASE WHEN passes THEN value END AS of_selected,
        CASE WHEN passes THEN of_member END AS of_peer
    FROM selected_sections
    JOIN tagged_rows USING (indicator_code, year)
)
SELECT
    selection_id,
    exact_mean(of_selected) AS selected_value,
    exact_mean(of_peer) AS peer_mean,
    exact_mean(of_focus) AS focus_value,
    focus_value - peer_mean AS gap,
    abs(selected_value - focus_value) AS distance
FROM report_selections
LEFT JOIN kept USING (selection_id)
GROUP BY selection_id
