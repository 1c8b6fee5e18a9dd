WITH lines AS (
    SELECT
        'yoy' AS report, *,
        value - lag(value) OVER (PARTITION BY country_code, indicator_code ORDER BY year) AS result
    FROM cells
    UNION ALL
    SELECT
        'rank', cells.*,
        abs(sense) * rank() OVER (
            PARTITION BY indicator_code, year
            ORDER BY sense * (value IS NOT NULL)::INTEGER, sense * value
        )
    FROM cells
    LEFT JOIN senses USING (indicator_code)
    WHERE country_code <> 'EU27_2020'
    UNION ALL
    SELECT 'gap', focus.*, focus.value - published.value
    FROM cells focus
    JOIN cells published USING (indicator_code, year)
    WHERE focus.country_code = 'PL' AND published.country_code = 'EU27_2020'
)
SELECT
    report,
    row_number() OVER (
        PARTITION BY report
        ORDER BY
            CASE report WHEN 'yoy' THEN country_code END, indicator_code, year, result, country_code
    ) AS line_no,
    country_code, indicator_code, year, value, result::DECIMAL(13, 3) AS result
FROM lines
