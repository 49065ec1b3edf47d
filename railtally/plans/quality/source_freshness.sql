SELECT as_of, (SELECT max(actual_timestamp) FROM reports) AS max_loaded_at,
       (SELECT epoch_us(as_of) - epoch_us(max(actual_timestamp)) FROM reports) / 1e6 AS age_seconds,
       (SELECT CASE WHEN max(actual_timestamp) >= as_of - INTERVAL 1 HOUR THEN 'pass'
                    WHEN max(actual_timestamp) >= as_of - INTERVAL 2 HOUR THEN 'warn'
                    ELSE 'error' END
        FROM reports) AS status
FROM generate_series(
    TIMESTAMP '2025-10-26 12:30:00', TIMESTAMP '2025-10-26 14:30:00', INTERVAL 1 HOUR
) AS clocks (as_of)
