WITH messages AS (
    SELECT message ->> '$.header.msg_type' AS kind, message ->> '$.body.train_id' AS train_id,
           message ->> '$.body.train_terminated' AS terminated,
           epoch_ms(try_cast(regexp_extract(
               message ->> '$.header.msg_queue_timestamp', '^\d{1,13}$') AS BIGINT)) AS queued_at
    FROM feed_messages
    WHERE json_type(message, '$.body.train_id') = 'VARCHAR'
),
trains AS (
    SELECT train_id,
           min(queued_at) FILTER (kind = '0001') AS activated_at,
           max(queued_at) FILTER (kind = '0002') AS cancelled_at,
           max(queued_at) FILTER (kind = '0005') AS reinstated_at,
           max(queued_at) FILTER (kind = '0003') AS last_movement_at,
           bool_or(kind = '0003' AND terminated = 'true') AS finished
    FROM messages
    WHERE kind IN ('0001', '0002', '0003', '0005') AND train_id <> '' AND queued_at IS NOT NULL
    GROUP BY train_id
)
SELECT * EXCLUDE (finished),
       CASE WHEN cancelled_at > coalesce(reinstated_at, '-infinity') THEN 'cancelled'
            WHEN finished THEN 'finished'
            WHEN last_movement_at IS NOT NULL THEN 'started'
            ELSE 'waiting'
       END AS state
FROM trains
