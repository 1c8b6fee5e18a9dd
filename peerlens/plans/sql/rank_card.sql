WITH ranks AS (
    SELECT
        indicator_code, period,
        1 + count(DISTINCT other.member_mean) FILTER (other.member_mean < focus.focus_mean)
            AS focus_rank,
        count(other.member_mean) AS member_count
    FROM period_means focus
    JOIN period_means other USING (indicator_code, period)
    WHERE focus.focus_mean IS NOT NULL
    GROUP BY ALL
)
SELECT
    ranks.*,
    focus_rank || CASE
        WHEN focus_rank % 100 // 10 <> 1 AND focus_rank % 10 IN (1, 2, 3)
        THEN ['st', 'nd', 'rd'][focus_rank % 10]
        ELSE 'th'
    END || ' lowest' AS rank_text,
    CASE
        WHEN focus_rank BETWEEN 11 AND 20 THEN '#F39C12'
        WHEN (focus_rank < 11) = (direction IS NOT DISTINCT FROM 'lower') THEN '#2E7D32'
        ELSE '#C0392B'
    END AS colour
FROM ranks
LEFT JOIN dim_indicator USING (indicator_code)
