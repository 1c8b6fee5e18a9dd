WITH means AS (
    SELECT
        selection_id, country_code,
        coalesce(len(country_codes), 0) = 0 OR list_contains(country_codes, country_code) AS passes,
        exact_mean(of_member) AS member_mean, exact_mean(of_focus) AS focus_mean
    FROM selected_sections
    JOIN tagged_rows USING (indicator_code, year)
    GROUP BY ALL
),
directions AS (
    SELECT
        selection_id,
        CASE WHEN count(DISTINCT indicator_code) = 1 AND max(direction) = 'lower' THEN 1 ELSE -1 END
            AS sense
    FROM selected_sections
    LEFT JOIN dim_indicator USING (indicator_code)
    GROUP BY ALL
),
field AS (
    SELECT
        *,
        max(focus_mean) OVER (PARTITION BY selection_id) AS focus_value,
        passes AND member_mean IS NOT NULL AS competes
    FROM means
    JOIN directions USING (selection_id)
),
findings AS (
    SELECT
        selection_id, sense, focus_value,
        CASE WHEN focus_value IS NOT NULL
            THEN 1 + count(DISTINCT member_mean) FILTER (member_mean < focus_value)
        END AS place,
        (list(country_code ORDER BY sense * member_mean, country_code) FILTER (competes))[:3]
            AS leaders,
        (list(member_mean ORDER BY sense * member_mean) FILTER (competes))[:3] AS levels,
        (
            list(country_code ORDER BY abs(member_mean - focus_value), country_code)
            FILTER (competes AND country_code <> 'PL' AND focus_value IS NOT NULL)
        )[:3] AS look_alikes
    FROM field
    GROUP BY selection_id, sense, focus_value
),
leader_means AS (
    SELECT selection_id, exact_mean(level) AS leader_mean
    FROM (SELECT selection_id, unnest(levels) AS level FROM findings)
    GROUP BY ALL
)
SELECT
    selection_id,
    place || CASE
        WHEN place % 100 // 10 <> 1 AND place % 10 IN (1, 2, 3) THEN ['st', 'nd', 'rd'][place % 10]
        ELSE 'th'
    END || ' lowest' AS rank_text,
    CASE
        WHEN place BETWEEN 11 AND 20 THEN '#F39C12'
        WHEN (place < 11) = (sense = 1) THEN '#2E7D32'
        WHEN place IS NOT NULL THEN '#C0392B'
    END AS colour,
    array_to_string(leaders, ',') AS leader_codes,
    array_to_string(look_alikes, ',') AS similar_codes,
    focus_value::DOUBLE / nullif(leader_mean, 0)::DOUBLE * 100 AS percent_of_leaders
FROM report_selections
LEFT JOIN findings USING (selection_id)
LEFT JOIN leader_means USING (selection_id)
