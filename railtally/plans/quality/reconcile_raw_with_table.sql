WITH landed AS (
    SELECT actual_timestamp, train_id, event_type, loc_stanox, variation_status, toc_id
    FROM raw_reports
),
stored AS (
    SELECT actual_timestamp, train_id, event_type, loc_stanox, variation_status, toc_id FROM reports
),
sides AS (
    SELECT actual_timestamp, 'both' AS side FROM (FROM landed INTERSECT ALL FROM stored)
    UNION ALL SELECT actual_timestamp, 'raw' FROM (FROM landed EXCEPT ALL FROM stored)
    UNION ALL SELECT actual_timestamp, 'table' FROM (FROM stored EXCEPT ALL FROM landed)
)
SELECT date_trunc('hour', actual_timestamp) AS hour_start,
       count(*) FILTER (side = 'both') AS matched_rows,
       count(*) FILTER (side = 'raw') AS raw_only_rows,
       count(*) FILTER (side = 'table') AS table_only_rows, bool_and(side = 'both') AS in_sync
FROM sides
WHERE actual_timestamp IS NOT NULL
GROUP BY ALL
