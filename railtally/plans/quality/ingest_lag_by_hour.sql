WITH ranked AS (
    SELECT date_trunc('hour', actual_timestamp) AS hour_start, broker_time,
           (floor(epoch(broker_time)) - floor(epoch(actual_timestamp)))::BIGINT AS lag,
           100 * row_number() OVER (same_hour ORDER BY lag) / count(*) OVER same_hour AS covered
    FROM topic_reports
    WHERE actual_timestamp IS NOT NULL
    WINDOW same_hour AS (PARTITION BY hour_start)
)
SELECT hour_start, count(*) AS message_count,
       count(*) FILTER (broker_time >= hour_start + INTERVAL 1 HOUR) AS after_hour_count,
       min(lag) FILTER (covered >= 50) AS p50_lag_seconds,
       min(lag) FILTER (covered >= 99) AS p99_lag_seconds, max(lag) AS max_lag_seconds
FROM ranked
GROUP BY hour_start
