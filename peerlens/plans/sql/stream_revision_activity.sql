SELECT
    make_timestamp(epoch_us(published_at))::DATE AS published_day,
    indicator_code,
    count(*) AS revision_count,
    count(*) FILTER (is_delete) AS delete_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 86400000000) AS late_count,
    count(DISTINCT country_code) AS country_count
FROM revisions
GROUP BY ALL
