SELECT *, (row_number() OVER (
           PARTITION BY actual_date ORDER BY late_trains DESC, loc_stanox))::INTEGER AS day_rank
FROM (
    SELECT actual_timestamp::DATE AS actual_date, loc_stanox,
           count(DISTINCT train_id) FILTER (variation_status = 'LATE') AS late_trains,
           count(DISTINCT train_id) AS train_count
    FROM reports
    WHERE actual_timestamp IS NOT NULL AND loc_stanox <> ''
    GROUP BY ALL
)
WHERE late_trains > 0
QUALIFY day_rank <= 10
