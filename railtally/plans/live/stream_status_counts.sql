SELECT date_trunc('hour', actual_timestamp) AS hour_start, variation_status,
       count(*) FILTER (broker_time <= actual_timestamp + INTERVAL 2 HOUR) AS timely_count,
       count(*) FILTER (broker_time > actual_timestamp + INTERVAL 2 HOUR) AS overdue_count
FROM topic_reports
WHERE actual_timestamp IS NOT NULL
GROUP BY ALL
