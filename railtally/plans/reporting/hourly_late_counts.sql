SELECT actual_timestamp_utc::DATE AS actual_date,
       strftime(actual_timestamp_utc, '%H:00:00') AS actual_hour, variation_status,
       count(*) AS record_count
FROM fact
WHERE variation_status = 'LATE'
GROUP BY ALL
