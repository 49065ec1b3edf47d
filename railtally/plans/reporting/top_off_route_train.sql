SELECT train_id, count(*) AS record_count
FROM fact
WHERE variation_status = 'OFF ROUTE'
GROUP BY train_id
QUALIFY row_number() OVER (ORDER BY record_count DESC, train_id NULLS LAST) = 1
