WITH marked AS (
    SELECT *, (SELECT max(started_at)::TIMESTAMP FROM refresh_runs
               WHERE process_date = dt AND process_hour = hour) AS last_run_at
    FROM raw
)
SELECT dt, hour, last_run_at, count(*) AS total_lines,
       count(*) FILTER (pending) AS pending_lines,
       count(DISTINCT file_path) FILTER (pending) AS pending_files,
       min(landed_at) FILTER (pending) AS pending_since
FROM (SELECT *, coalesce(landed_at > last_run_at, true) AS pending FROM marked)
GROUP BY ALL
HAVING pending_lines > 0
