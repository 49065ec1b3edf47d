SELECT isodow(clock)::INTEGER AS local_weekday, hour(clock)::INTEGER AS local_hour,
       count(DISTINCT clock::DATE) AS day_count, count(*) AS record_count,
       count(*) FILTER (variation_status = 'LATE') AS late_count,
       100 * late_count / record_count AS pct_late
FROM (SELECT *, timezone('Europe/London', timezone('UTC', actual_timestamp_utc)) AS clock FROM fact)
WHERE clock IS NOT NULL
GROUP BY local_weekday, local_hour
