SELECT received_at AS silent_from, lead(received_at) OVER (ORDER BY received_at) AS silent_until,
       (floor(epoch(silent_until)) - floor(epoch(silent_from)))::BIGINT AS silent_seconds
FROM (SELECT DISTINCT received_at FROM frames)
QUALIFY silent_until > silent_from + INTERVAL 15 MINUTE
