-- The ranking insights without their commentary, whose wording is free.
WITH field AS (
    SELECT
        member.*,
        focus.value AS focus_value,
        row_number() OVER (
            PARTITION BY indicator_code, year ORDER BY sense * member.value, member.country_code
        ) AS place,
        CASE WHEN place <= 3 THEN member.value END AS of_leader
    FROM directed_values member
    JOIN valued_cells focus USING (indicator_code, year)
    WHERE focus.country_code = 'PL'
)
SELECT
    indicator_code, year,
    1 + count(*) FILTER (sense * value < sense * focus_value) AS focus_rank,
    string_agg(country_code, ',' ORDER BY place) FILTER (place <= 3) AS leader_codes,
    array_to_string((
        list(country_code ORDER BY abs(value - focus_value), country_code)
        FILTER (country_code <> 'PL')
    )[:3], ',') AS similar_codes,
    focus_value - exact_mean(of_leader) AS gap_to_leaders
FROM field
GROUP BY indicator_code, year, focus_value
HAVING bool_or(country_code <> 'PL')
