SELECT company_name,
       count(*) AS record_count,
       count(*) FILTER (variation_status = 'LATE') AS late_count,
       count(*) FILTER (variation_status = 'ON TIME') AS on_time_count,
       count(*) FILTER (variation_status = 'EARLY') AS early_count,
       count(*) FILTER (variation_status = 'OFF ROUTE') AS off_route_count,
       100 * on_time_count / nullif(record_count, 0) AS pct_on_time
FROM fact
GROUP BY company_name
