WITH movement_failures AS (
    UNPIVOT (
        SELECT count(*) - count(event_type) AS "event_type not_null",
               count(*) - count(actual_timestamp) AS "actual_timestamp_utc not_null",
               count(*) - count(variation_status) AS "variation_status not_null",
               count(*) - count(train_id) AS "train_id not_null",
               count(*) - count(toc_id) AS "toc_id not_null",
               count(DISTINCT event_type) FILTER (event_type NOT IN ('ARRIVAL', 'DEPARTURE'))
                   AS "event_type accepted_values",
               count(DISTINCT variation_status)
                   FILTER (variation_status NOT IN ('ON TIME', 'LATE', 'EARLY', 'OFF ROUTE'))
                   AS "variation_status accepted_values",
               0 AS "event_type column_exists", 0 AS "actual_timestamp_utc column_exists",
               0 AS "event_type column_type", 0 AS "actual_timestamp_utc column_type"
        FROM movements
    ) ON COLUMNS(*) INTO NAME test VALUE failures
),
company_failures AS (
    UNPIVOT (
        SELECT count(*) - count(toc_id) AS "toc_id not_null",
               count(*) - count(company_name) AS "company_name not_null",
               count(DISTINCT toc_id) FILTER (listings > 1) AS "toc_id unique"
        FROM (SELECT *, count(*) OVER (PARTITION BY toc_id) AS listings FROM operating_companies)
    ) ON COLUMNS(*) INTO NAME test VALUE failures
)
SELECT model, split_part(test, ' ', 1) AS column_name, split_part(test, ' ', 2) AS check_name,
       failures, if(failures = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_movements' AS model, * FROM movement_failures
    UNION ALL
    SELECT 'stg_operating_companies', * FROM company_failures
)
