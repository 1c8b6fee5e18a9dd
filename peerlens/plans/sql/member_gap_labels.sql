SELECT
    country_code, indicator_code, year,
    own_mean - peer_mean AS gap,
    ['below', 'at', 'above'][sign(gap) + 2] AS side,
    concat(CASE WHEN round(gap, 2) > 0 THEN '+' END, round(gap, 2), ' ', gap_unit) AS gap_text
FROM (
    SELECT country_code, indicator_code, year, exact_mean(of_member) AS own_mean
    FROM tagged_rows
    WHERE of_member IS NOT NULL
    GROUP BY ALL
)
JOIN yearly_means USING (indicator_code, year)
LEFT JOIN dim_indicator USING (indicator_code)
