WITH calls AS (
    FROM reports WHERE train_id <> '' AND loc_stanox <> '' AND actual_timestamp IS NOT NULL
),
departures AS (
    SELECT DISTINCT train_id, loc_stanox AS from_stanox, next_report_stanox AS to_stanox,
                    actual_timestamp AS departed_at
    FROM calls
    WHERE event_type = 'DEPARTURE' AND next_report_stanox <> ''
),
arrivals AS (
    SELECT DISTINCT train_id, loc_stanox, actual_timestamp AS arrived_at
    FROM calls
    WHERE event_type = 'ARRIVAL'
)
SELECT departures.*, arrived_at,
       (floor(epoch(arrived_at)) - floor(epoch(departed_at)))::BIGINT AS run_seconds
FROM departures
LEFT JOIN arrivals
  ON arrivals.train_id = departures.train_id AND loc_stanox = to_stanox
 AND arrived_at BETWEEN departed_at AND departed_at + INTERVAL 60 MINUTE
