SELECT event_source, variation_status,
       CASE WHEN offroute_ind = 'true' THEN 'OFF ROUTE' WHEN abs(delay) < 60 THEN 'ON TIME'
            WHEN delay > 0 THEN 'LATE' WHEN delay < 0 THEN 'EARLY' END AS implied_status,
       count(*) AS record_count, variation_status = implied_status AS agrees
FROM delays
GROUP BY ALL
