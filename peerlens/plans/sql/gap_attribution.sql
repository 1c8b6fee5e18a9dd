-- The shares are made orthogonal one after another, and their coefficients found backwards.
WITH centred AS (
    SELECT
        indicator_code, country_code,
        value - avg(value) OVER own AS gap,
        fossil_share - avg(fossil_share) OVER own AS fossil,
        coal_share - avg(coal_share) OVER own AS coal,
        industry_share - avg(industry_share) OVER own AS industry
    FROM member_values
    JOIN country_attributes USING (country_code)
    WHERE year = 2024 AND fossil_share + coal_share + industry_share IS NOT NULL
    WINDOW own AS (PARTITION BY indicator_code)
    QUALIFY count(*) OVER own >= 10
        AND count(DISTINCT fossil_share) OVER own > 1
        AND count(DISTINCT coal_share) OVER own > 1
        AND count(DISTINCT industry_share) OVER own > 1
),
beyond_fossil AS (
    SELECT
        *, coal - fossil * regr_slope(coal, fossil) OVER (PARTITION BY indicator_code) AS own_coal
    FROM centred
),
beyond_both AS (
    SELECT
        *,
        industry - fossil * regr_slope(industry, fossil) OVER (PARTITION BY indicator_code)
            - own_coal * regr_slope(industry, own_coal) OVER (PARTITION BY indicator_code)
            AS own_industry
    FROM beyond_fossil
),
determined AS (
    SELECT indicator_code
    FROM beyond_both
    GROUP BY ALL
    HAVING sum(own_coal ** 2) / sum(coal ** 2) * sum(own_industry ** 2) / sum(industry ** 2)
        BETWEEN 1e-6 AND 2
),
with_industry AS (
    SELECT
        *,
        industry * regr_slope(gap, own_industry) OVER (PARTITION BY indicator_code) AS industry_part
    FROM beyond_both
    SEMI JOIN determined USING (indicator_code)
)
SELECT
    indicator_code, country_code, gap,
    fossil * regr_slope(gap - industry_part, fossil) OVER (PARTITION BY indicator_code)
        + own_coal * regr_slope(gap - industry_part, own_coal) OVER (PARTITION BY indicator_code)
        AS mix_part,
    industry_part,
    gap - mix_part - industry_part AS unexplained
FROM with_industry
