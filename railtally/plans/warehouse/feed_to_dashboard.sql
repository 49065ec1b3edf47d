WITH timed AS (
    SELECT *, coalesce(epoch_ms(try_cast(regexp_extract(actual_timestamp, '^\d{1,13}$') AS BIGINT)),
                       received_at) AS filed_at
    FROM feed_movements
)
SELECT strftime(filed_at, '%Y-%m-%d') AS dt, strftime(filed_at, '%H') AS hour, company_name,
       count(*) AS record_count,
       count(*) FILTER (variation_status = 'LATE') AS late_count,
       count(*) FILTER (variation_status = 'ON TIME') AS on_time_count,
       count(*) FILTER (variation_status = 'EARLY') AS early_count,
       count(*) FILTER (variation_status = 'OFF ROUTE') AS off_route_count
FROM timed LEFT JOIN operating_companies USING (toc_id)
GROUP BY ALL
