SELECT train_id, company_name, count(*) AS record_count
FROM topic_objects LEFT JOIN operating_companies USING (toc_id)
GROUP BY ALL
HAVING count(*) FILTER (variation_status NOT IN ('LATE', 'OFF ROUTE')) = count(*)
