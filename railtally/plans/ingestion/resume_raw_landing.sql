SELECT dt, hour,
       count(*) FILTER (broker_time < TIMESTAMP '2025-10-26 09:00:00') AS rows_after_first,
       count(*) AS rows_after_second, count(*) AS rows_after_third
FROM filed
GROUP BY ALL
