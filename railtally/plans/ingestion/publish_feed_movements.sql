WITH instants AS (
    SELECT *, list_transform(
               [actual_timestamp, gbtt_timestamp, original_loc_timestamp, planned_timestamp],
               lambda millis: epoch_ms(try_cast(regexp_extract(millis, '^\d{1,13}$') AS BIGINT))
           ) AS utc,
           list_transform(utc, lambda t: timezone('Europe/London', timezone('UTC', t))) AS clocks
    FROM feed_movements
),
written AS (
    SELECT *, list_transform(clocks, lambda clock, i: coalesce(
               replace(strftime(clock, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
                   || if(clock = utc[i], '+00:00', '+01:00'),
               'None')) AS london
    FROM instants
)
SELECT * EXCLUDE (received_at, utc, clocks, london)
         REPLACE (london[1] AS actual_timestamp, london[2] AS gbtt_timestamp,
                  london[3] AS original_loc_timestamp, london[4] AS planned_timestamp)
FROM written
