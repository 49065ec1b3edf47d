WITH moments AS (
    SELECT train_id, actual_timestamp, count(*) AS reported,
           count(*) FILTER (variation_status = 'LATE') AS late,
           lag(actual_timestamp) OVER (PARTITION BY train_id ORDER BY actual_timestamp) AS previous
    FROM reports
    WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
    GROUP BY train_id, actual_timestamp
),
numbered AS (
    SELECT *, count(*) FILTER (actual_timestamp > previous + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY train_id ORDER BY actual_timestamp) AS session_no
    FROM moments
)
SELECT train_id, min(actual_timestamp) AS started_at, max(actual_timestamp) AS ended_at,
       sum(reported)::BIGINT AS report_count, sum(late)::BIGINT AS late_count
FROM numbered
GROUP BY train_id, session_no
