SELECT
    selection_id, indicator_code,
    display_unit AS unit,
    CASE WHEN direction IN ('lower', 'higher') THEN direction || ' value = better' END
        AS direction_text,
    concat(
        'Selected indicator: ', coalesce(replace(indicator_label, '"', ''), 'select indicator'),
        ' | Unit: ', display_unit, ' | ', direction_text
    ) AS subtitle
FROM report_selections
LEFT JOIN selected_indicators USING (selection_id)
LEFT JOIN dim_indicator USING (indicator_code)
