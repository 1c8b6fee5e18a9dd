WITH means AS (
    SELECT
        selection_id, country_code,
        exact_mean(of_member) AS member_mean, exact_mean(of_focus) AS focus_mean
    FROM selected_sections
    JOIN tagged_rows USING (indicator_code, year)
    GROUP BY ALL
)
SELECT
    selection_id, focus_value,
    CASE WHEN focus_value IS NOT NULL
        THEN 1 + count(DISTINCT member_mean) FILTER (member_mean < focus_value)
    END AS focus_rank,
    count(member_mean) AS member_count
FROM report_selections
LEFT JOIN (
    SELECT *, max(focus_mean) OVER (PARTITION BY selection_id) AS focus_value FROM means
) USING (selection_id)
GROUP BY selection_id, focus_value
