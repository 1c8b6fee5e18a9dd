SELECT country_code, year, indicator_code, value, file_id
FROM downloaded_fact
QUALIFY 1 = row_number() OVER (
    PARTITION BY country_code, indicator_code, year
    ORDER BY downloaded_at DESC, file_id DESC, value DESC NULLS LAST
)
