WITH records AS (
    SELECT (dt || ' ' || hour || ':00:00')::TIMESTAMP AS folder,
           coalesce(date_trunc('hour', actual_timestamp), folder) AS hour_start, actual_timestamp
    FROM raw_reports
    WHERE is_object
),
incoming AS (
    SELECT hour_start, count(*) AS new_rows, count(*) FILTER (folder <> hour_start) AS moved,
           count(*) FILTER (actual_timestamp IS NULL) AS untimed
    FROM records
    GROUP BY ALL
),
stored AS (
    SELECT date_trunc('hour', actual_timestamp) AS hour_start, count(*) AS old_rows
    FROM reports
    WHERE actual_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start, new_rows IS NOT NULL AS replaced, coalesce(old_rows, 0) AS rows_before,
       coalesce(new_rows, old_rows) AS rows_after, coalesce(moved, 0) AS moved_rows,
       coalesce(untimed, 0) AS untimed_rows
FROM stored FULL JOIN incoming USING (hour_start)
