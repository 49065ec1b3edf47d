WITH stored AS (
    SELECT strftime(actual_timestamp, '%Y-%m-%d') AS dt, strftime(actual_timestamp, '%H') AS hour,
           count(*) AS stored_rows
    FROM reports
    GROUP BY ALL
)
SELECT replace(dt, '-', '') || hour AS partition_id,
       if(stray_rows = 0, 'loaded', 'rejected') AS outcome, input_files, input_rows,
       if(stray_rows = 0, input_rows, 0) AS output_rows, coalesce(stored_rows, 0) AS rows_before,
       if(stray_rows = 0, input_rows, rows_before) AS rows_after
FROM processed_hours LEFT JOIN stored USING (dt, hour)
