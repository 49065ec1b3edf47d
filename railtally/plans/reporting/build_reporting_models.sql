WITH recent AS (SELECT * FROM fact WHERE actual_timestamp_utc >= DATE '2025-10-22'),
punctual AS (
    SELECT train_id, company_name FROM fact
    EXCEPT
    SELECT train_id, company_name FROM fact
    WHERE variation_status IS NULL OR variation_status IN ('LATE', 'OFF ROUTE')
),
late_dates AS (SELECT DISTINCT actual_timestamp_utc::DATE FROM fact WHERE variation_status = 'LATE')
SELECT 'staging' AS layer, 'stg_movements' AS model, count(*) AS row_count FROM movements
UNION ALL SELECT 'staging', 'stg_operating_companies', count(*) FROM operating_companies
UNION ALL SELECT 'reporting', 'fct_movements', count(*) FROM fact
UNION ALL SELECT 'reporting', 'top_off_route_train', least(count(*), 1)
          FROM fact WHERE variation_status = 'OFF ROUTE'
UNION ALL SELECT 'reporting', 'top_late_company', least(count(*), 1)
          FROM recent WHERE variation_status = 'LATE'
UNION ALL SELECT 'reporting', 'top_on_time_company', least(count(*), 1)
          FROM recent WHERE variation_status = 'ON TIME'
UNION ALL SELECT 'reporting', 'never_late_or_off_route', count(*) FROM punctual
UNION ALL SELECT 'reporting', 'peak_late_hour_per_day', count(*) FROM late_dates
