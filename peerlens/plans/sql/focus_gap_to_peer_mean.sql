SELECT year, indicator_code, value AS focus_value, peer_mean, value - peer_mean AS gap
FROM fact
JOIN yearly_means USING (indicator_code, year)
WHERE country_code = 'PL' AND peer_mean IS NOT NULL
