SELECT train_id, company_name,
       list(variation_status ORDER BY variation_status NULLS FIRST) AS variation_statuses
FROM fact
GROUP BY ALL
