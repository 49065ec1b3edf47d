WITH marked AS (
    SELECT *, received_at > min(received_at) OVER (PARTITION BY message_id) AS redelivered,
           len(list_filter(elements, lambda e: (e ->> '$.header.msg_type') = '0003')) AS moves
    FROM frames
)
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start, count(*) AS frame_count,
       count(*) FILTER (redelivered) AS redelivered_count,
       count(*) - count(elements) AS broken_count,
       coalesce(sum(moves), 0)::BIGINT AS movement_count,
       coalesce(sum(len(elements) - moves), 0)::BIGINT AS other_count
FROM marked
GROUP BY ALL
