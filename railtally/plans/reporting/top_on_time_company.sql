SELECT company_name, variation_status, count(*) AS record_count
FROM fact
WHERE variation_status = 'ON TIME' AND actual_timestamp_utc::DATE >= DATE '2025-10-25' - 3
GROUP BY company_name, variation_status
QUALIFY row_number() OVER (ORDER BY record_count DESC, company_name NULLS LAST) = 1
