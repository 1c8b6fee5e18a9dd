WITH weights AS (
    SELECT country_code, year, max(population) AS weight
    FROM country_population
    GROUP BY ALL
    HAVING weight > 0
),
means AS (
    SELECT
        indicator_code, year,
        count(*) AS member_count, exact_mean(value) AS unweighted_mean,
        count(weight) AS weighted_count, sum(value * weight) / sum(weight) AS weighted_mean
    FROM member_values
    LEFT JOIN weights USING (country_code, year)
    GROUP BY ALL
)
SELECT means.*, value AS published_value, value - unweighted_mean AS published_minus_unweighted
FROM means
LEFT JOIN (SELECT * FROM cells WHERE country_code = 'EU27_2020') USING (indicator_code, year)
