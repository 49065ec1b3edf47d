WITH calls AS (
    SELECT train_id, loc_stanox, event_type, gbtt_timestamp AS due_at, max(actual_timestamp) AS seen_at
    FROM reports
    WHERE train_id NOT IN ('', '0000000000') AND loc_stanox <> '' AND actual_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT arrival.due_at::DATE AS timetable_date, loc_stanox, count(*) AS connection_count,
       count(*) FILTER (departure.seen_at < arrival.seen_at + INTERVAL 5 MINUTE) AS missed_count,
       100 * missed_count / connection_count AS pct_missed
FROM calls AS arrival JOIN calls AS departure USING (loc_stanox)
WHERE arrival.event_type = 'ARRIVAL' AND departure.event_type = 'DEPARTURE'
  AND arrival.train_id <> departure.train_id
  AND departure.due_at BETWEEN arrival.due_at + INTERVAL 5 MINUTE AND arrival.due_at + INTERVAL 30 MINUTE
GROUP BY timetable_date, loc_stanox
