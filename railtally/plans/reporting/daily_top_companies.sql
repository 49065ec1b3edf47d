WITH dates AS (SELECT DISTINCT actual_timestamp_utc::DATE AS as_of_date FROM fact)
SELECT as_of_date, variation_status, company_name, count(*) AS record_count,
       (sum(count(*)) OVER question)::BIGINT AS status_total
FROM dates JOIN fact ON actual_timestamp_utc::DATE BETWEEN as_of_date - 3 AND as_of_date
WHERE variation_status IN ('LATE', 'ON TIME')
GROUP BY as_of_date, variation_status, company_name
WINDOW question AS (PARTITION BY as_of_date, variation_status)
QUALIFY row_number() OVER (question ORDER BY record_count DESC, company_name NULLS LAST) = 1
