SELECT train_id, company_name FROM fact
EXCEPT
SELECT train_id, company_name FROM fact
WHERE variation_status IS NULL OR variation_status IN ('LATE', 'OFF ROUTE')
