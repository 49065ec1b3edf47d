SELECT company_name, variation_status, count(*) AS number_of_records
FROM fact
WHERE variation_status = 'LATE' AND actual_timestamp_utc::DATE >= DATE '2025-10-25' - 3
GROUP BY company_name, variation_status
QUALIFY row_number() OVER (ORDER BY number_of_records DESC, company_name NULLS LAST) = 1
