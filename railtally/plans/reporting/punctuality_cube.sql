SELECT grouping(actual_date, company_name, event_type, event_source)::INTEGER AS rolled_up,
       actual_date, company_name, event_type, event_source,
       count(*) AS record_count,
       count(*) FILTER (variation_status = 'LATE') AS late_count,
       count(*) FILTER (variation_status = 'ON TIME') AS on_time_count,
       count(*) FILTER (variation_status = 'EARLY') AS early_count,
       count(*) FILTER (variation_status = 'OFF ROUTE') AS off_route_count,
       100 * on_time_count / nullif(record_count, 0) AS pct_on_time
FROM (SELECT *, actual_timestamp_utc::DATE AS actual_date FROM fact)
GROUP BY CUBE (actual_date, company_name, event_type, event_source)
HAVING record_count > 0
