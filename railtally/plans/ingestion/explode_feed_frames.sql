WITH queued AS (
    SELECT *, epoch_ms(try_cast(regexp_extract(
               message ->> '$.header.msg_queue_timestamp', '^\d{1,13}$') AS BIGINT)) AS queued_at,
           timezone('Europe/London', timezone('UTC', queued_at)) AS clock
    FROM feed_messages
)
SELECT frame_id, message_index, message ->> '$.header.msg_type' AS msg_type,
       message ->> '$.body.train_id' AS train_id, queued_at,
       replace(strftime(clock, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')
           || if(clock = queued_at, '+00:00', '+01:00') AS queued_london
FROM queued
