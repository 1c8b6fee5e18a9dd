SELECT means.*, value AS focus_value, value - peer_mean AS gap
FROM (
    SELECT indicator_code, year, count(*) AS member_count, exact_mean(value) AS peer_mean
    FROM revised_cells
    SEMI JOIN members USING (country_code)
    WHERE value IS NOT NULL
    GROUP BY ALL
) means
LEFT JOIN (SELECT * FROM revised_cells WHERE country_code = 'PL') USING (indicator_code, year)
