SELECT date_trunc('hour', actual_timestamp_utc) AS period_start, variation_status,
       count(*) AS record_count
FROM fact
GROUP BY ALL
