WITH moments AS (
    SELECT train_id, actual_timestamp AS reported_at,
           reported_at + to_minutes(
               10 + max(try_cast(regexp_extract(next_report_run_time, '^\d{1,4}$') AS INTEGER))
           ) AS deadline,
           lead(reported_at) OVER (PARTITION BY train_id ORDER BY reported_at) AS resumed_at
    FROM reports
    WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
    GROUP BY train_id, reported_at
)
SELECT *
FROM moments
WHERE deadline < (SELECT max(reported_at) FROM moments)
  AND (resumed_at IS NULL OR resumed_at > deadline)
