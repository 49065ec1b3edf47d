SELECT company_name, count(*) AS record_count,
       count(*) FILTER (event_source = 'MANUAL') AS manual_count,
       100 * count(*) FILTER (event_source = 'MANUAL' AND variation_status = 'LATE')
           / nullif(manual_count, 0) AS pct_late_manual,
       100 * count(*) FILTER (event_source = 'AUTOMATIC' AND variation_status = 'LATE')
           / nullif(count(*) FILTER (event_source = 'AUTOMATIC'), 0) AS pct_late_automatic
FROM movements JOIN operating_companies USING (toc_id)
GROUP BY company_name
