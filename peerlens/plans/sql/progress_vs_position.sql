SELECT
    country_code, indicator_code,
    end_value - start_value AS absolute_change,
    rank() OVER (PARTITION BY indicator_code ORDER BY sense * start_value) AS rank_2013,
    rank() OVER (PARTITION BY indicator_code ORDER BY sense * end_value) AS rank_2024,
    ['improved', 'same', 'worsened'][sense * sign(absolute_change) + 2] AS progress,
    ['rose', 'same', 'fell'][sign(rank_2024 - rank_2013) + 2] AS standing
FROM member_ends
JOIN senses USING (indicator_code)
