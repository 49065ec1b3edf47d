WITH seen AS (
    SELECT run_id, started_at, raw_reports.* EXCLUDE (file_path, landed_at, is_object)
    FROM refresh_runs
    JOIN raw_reports ON dt = process_date AND hour = process_hour AND landed_at <= started_at
),
last_loaded AS (
    SELECT run_id, dt, hour
    FROM seen
    GROUP BY run_id, started_at, dt, hour
    HAVING count(*) FILTER (strftime(actual_timestamp, '%Y-%m-%d%H') <> dt || hour) = 0
    QUALIFY row_number() OVER (PARTITION BY dt, hour ORDER BY started_at DESC) = 1
),
stored AS (
    SELECT *, strftime(actual_timestamp, '%Y-%m-%d') AS dt, strftime(actual_timestamp, '%H') AS hour
    FROM reports
)
SELECT * FROM stored ANTI JOIN last_loaded USING (dt, hour)
UNION ALL BY NAME
SELECT * EXCLUDE (run_id, started_at) FROM seen SEMI JOIN last_loaded USING (run_id)
