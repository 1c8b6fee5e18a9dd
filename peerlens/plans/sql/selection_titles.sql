WITH topics AS (
    SELECT
        selection_id,
        lower(regexp_replace(replace(indicator_label, '"', ''), '[^A-Za-z]', ' ', 'g')) AS label,
        list_position(
            [regexp_matches(label, 'ghg|emissions'), regexp_matches(label, 'renewable|energy')],
            true
        ) AS topic
    FROM report_selections
    LEFT JOIN selected_indicators USING (selection_id)
    LEFT JOIN dim_indicator USING (indicator_code)
)
SELECT
    selection_id,
    concat(
        ['GHG emissions per capita: ', 'Renewable energy share: '][topic],
        (SELECT country_name FROM dim_country WHERE country_code = 'PL'),
        ' vs EU-27 (2013-2024)'
    ) AS chart_title,
    concat(
        'EU-27 Country Ranking',
        [' (↓ lower emissions = better)', ' (↑ higher renewable share = better)'][topic]
    ) AS ranking_title
FROM topics
