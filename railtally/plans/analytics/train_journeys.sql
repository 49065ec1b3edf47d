WITH timed AS (
    SELECT *, min(actual_timestamp) OVER train AS started_at,
           max(actual_timestamp) OVER train AS ended_at
    FROM (SELECT DISTINCT * FROM delays)
    WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
    WINDOW train AS (PARTITION BY train_id)
)
SELECT train_id, started_at, ended_at,
       min(loc_stanox) FILTER (loc_stanox <> '' AND actual_timestamp = started_at) AS origin_stanox,
       min(loc_stanox) FILTER (loc_stanox <> '' AND actual_timestamp = ended_at) AS final_stanox,
       count(*) AS report_count, count(*) FILTER (variation_status = 'LATE') AS late_count,
       count(*) FILTER (variation_status = 'OFF ROUTE') AS off_route_count,
       max(delay) AS max_delay_seconds, count(*) FILTER (train_terminated = 'true') > 0 AS finished
FROM timed
GROUP BY train_id, started_at, ended_at
