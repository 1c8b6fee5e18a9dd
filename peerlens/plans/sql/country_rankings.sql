SELECT
    fact.*,
    abs(sense) * rank() OVER (
        PARTITION BY indicator_code, year
        ORDER BY sense * (value IS NOT NULL)::INTEGER, sense * value
    ) AS rank_in_eu
FROM fact
LEFT JOIN senses USING (indicator_code)
WHERE country_code <> 'EU27_2020'
