SELECT run_id, process_date, process_hour, started_at::TIMESTAMP AS started_at, run_type,
       CASE WHEN count(dt) = 0 THEN 'skipped'
            WHEN bool_or(strftime(actual_timestamp, '%Y-%m-%d%H') <> dt || hour) THEN 'rejected'
            ELSE 'loaded' END AS outcome,
       count(dt) AS row_count
FROM refresh_runs
LEFT JOIN raw_reports ON dt = process_date AND hour = process_hour AND landed_at <= started_at
GROUP BY ALL
