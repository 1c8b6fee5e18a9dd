WITH focus AS (
    SELECT *, count(*) OVER (PARTITION BY indicator_code) AS year_count
    FROM valued_cells
    WHERE country_code = 'PL' AND year BETWEEN 2013 AND 2024
),
candidates AS (
    SELECT
        indicator_code, other.country_code, year_count,
        sum((other.value - focus.value)::DECIMAL(19, 3) * (other.value - focus.value)) AS squares
    FROM focus
    JOIN member_values other USING (indicator_code, year)
    WHERE other.country_code <> 'PL'
    GROUP BY ALL
    HAVING count(*) = max(year_count)
)
SELECT
    indicator_code,
    (row_number() OVER (PARTITION BY indicator_code ORDER BY squares, country_code))::INTEGER
        AS place,
    country_code, year_count::INTEGER AS year_count, sqrt(squares / year_count) AS distance
FROM candidates
QUALIFY place <= 10
