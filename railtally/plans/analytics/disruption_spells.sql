WITH numbered AS (
    SELECT *, row_number() OVER train AS place, lead(variation_status) OVER train AS following,
           place - row_number() OVER (
               PARTITION BY train_id, variation_status ORDER BY actual_timestamp
           ) AS spell
    FROM (SELECT DISTINCT train_id, actual_timestamp, variation_status FROM reports)
    WHERE COLUMNS(*) IS NOT NULL AND variation_status IN ('ON TIME', 'LATE', 'EARLY', 'OFF ROUTE')
    WINDOW train AS (PARTITION BY train_id ORDER BY actual_timestamp, variation_status)
)
SELECT train_id, variation_status, min(actual_timestamp) AS started_at,
       max(actual_timestamp) AS ended_at, count(*) AS report_count,
       last(following ORDER BY place) AS next_status
FROM numbered
WHERE variation_status IN ('LATE', 'OFF ROUTE')
GROUP BY train_id, variation_status, spell
