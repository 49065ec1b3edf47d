SELECT dt, hour, count(*) AS row_count, count(*) - count(actual_timestamp) AS untimed_count,
       count(*) FILTER (variation_status = 'LATE') AS late_count,
       count(DISTINCT train_id) AS train_count, min(actual_timestamp) AS first_time,
       max(actual_timestamp) AS last_time
FROM raw_reports
WHERE is_object
GROUP BY ALL
