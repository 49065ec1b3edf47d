SELECT time_bucket(INTERVAL 15 MINUTE, actual_timestamp_utc) - to_minutes(back) AS window_start,
       company_name, count(*) AS record_count,
       count(*) FILTER (variation_status = 'LATE') AS late_count,
       count(*) FILTER (variation_status = 'ON TIME') AS on_time_count,
       100 * on_time_count / record_count AS pct_on_time
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM fact WHERE actual_timestamp_utc IS NOT NULL)
GROUP BY window_start, company_name
