WITH filled AS (
    SELECT date_trunc('hour', actual_timestamp) AS hour_start, count(*) AS row_count
    FROM reports
    WHERE actual_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT earlier.hour_start + INTERVAL 1 HOUR AS gap_start, later.hour_start AS gap_end,
       date_diff('hour', gap_start, gap_end) AS missing_hours,
       earlier.row_count AS rows_before, later.row_count AS rows_after
FROM filled AS earlier ASOF JOIN filled AS later ON earlier.hour_start < later.hour_start
WHERE missing_hours > 0
