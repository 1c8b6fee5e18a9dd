WITH field AS (
    SELECT
        member.*, focus.value AS focus_value,
        CASE WHEN 3 >= row_number() OVER (
            PARTITION BY indicator_code, year ORDER BY sense * member.value, member.country_code
        ) THEN member.value END AS leader_value
    FROM (FROM directed_values SEMI JOIN member_ends USING (country_code, indicator_code)) member
    JOIN valued_cells focus USING (indicator_code, year)
    WHERE focus.country_code = 'PL'
),
standings AS (
    SELECT
        indicator_code, year,
        1 + count(*) FILTER (country_code <> 'PL') AS field_size,
        1 + count(*) FILTER (sense * value < sense * focus_value) AS place,
        (focus_value - exact_mean(leader_value))::DECIMAL(17, 7) AS gap
    FROM field
    GROUP BY indicator_code, year, focus_value
    HAVING bool_or(country_code <> 'PL')
)
SELECT
    indicator_code, late.field_size,
    early.place AS rank_2013, late.place AS rank_2024, early.place - late.place AS places_gained,
    early.gap AS gap_to_leaders_2013, late.gap AS gap_to_leaders_2024,
    ['narrowed', 'same', 'widened'][sign(abs(late.gap) - abs(early.gap)) + 2] AS gap_trend
FROM standings early
JOIN standings late USING (indicator_code)
WHERE early.year = 2013 AND late.year = 2024
