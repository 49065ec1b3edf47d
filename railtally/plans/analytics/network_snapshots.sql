WITH current_rows AS (
    SELECT train_id, variation_status, train_terminated, snapshot_at
    FROM (
        SELECT *, unnest(generate_series(
                   date_trunc('hour', actual_timestamp), actual_timestamp + INTERVAL 1 HOUR,
                   INTERVAL 15 MINUTE)) AS snapshot_at
        FROM reports
        WHERE train_id IS NOT NULL
    )
    WHERE actual_timestamp <= snapshot_at AND snapshot_at < actual_timestamp + INTERVAL 30 MINUTE
    QUALIFY rank() OVER (PARTITION BY train_id, snapshot_at ORDER BY actual_timestamp DESC) = 1
)
SELECT snapshot_at, count(DISTINCT train_id) AS running_trains,
       count(DISTINCT train_id) FILTER (variation_status = 'LATE') AS late_trains,
       count(DISTINCT train_id) FILTER (variation_status = 'OFF ROUTE') AS off_route_trains
FROM current_rows
ANTI JOIN (FROM current_rows WHERE train_terminated = 'true') USING (train_id, snapshot_at)
GROUP BY ALL
