-- The relations that the other SQL files build on. Times are plain timestamps in UTC.
WITH reports AS (
    SELECT COLUMNS('_timestamp$')::TIMESTAMP, COLUMNS(lambda c: c NOT LIKE '%timestamp')
    FROM movements
),
delays AS (
    SELECT *, (floor(epoch(actual_timestamp)) - floor(epoch(planned_timestamp)))::BIGINT AS delay
    FROM reports
),
fact AS (
    SELECT event_type, actual_timestamp AS actual_timestamp_utc, event_source, train_id,
           variation_status, reports.toc_id, company_name
    FROM reports LEFT JOIN operating_companies USING (toc_id)
),
steps AS (
    SELECT *,
           lead(event_type) OVER train AS next_event_type,
           lead(loc_stanox) OVER train AS next_stanox,
           (floor(epoch(lead(actual_timestamp) OVER train))
               - floor(epoch(actual_timestamp)))::BIGINT AS taken,
           (floor(epoch(lead(planned_timestamp) OVER train))
               - floor(epoch(planned_timestamp)))::BIGINT AS allowed
    FROM (
        SELECT DISTINCT train_id, actual_timestamp, event_type, loc_stanox, planned_timestamp
        FROM reports
    )
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW train AS (
        PARTITION BY train_id ORDER BY actual_timestamp, event_type, loc_stanox, planned_timestamp
    )
),
frames AS (
    SELECT frame_id, message_id, received_at::TIMESTAMP AS received_at,
           CASE WHEN try(json_type(frame_body)) = 'ARRAY'
                THEN try(json_extract(frame_body, '$[*]')) END AS elements
    FROM feed_frames
),
feed_messages AS (
    SELECT frame_id, received_at, unnest(elements) AS message,
           generate_subscripts(elements, 1)::INTEGER - 1 AS message_index
    FROM frames
),
feed_bodies AS (
    SELECT received_at, message -> 'body' AS body
    FROM feed_messages
    WHERE (message ->> '$.header.msg_type') = '0003' AND json_type(message -> 'body') = 'OBJECT'
),
feed_movements AS (
    SELECT received_at, unnest(json_transform(body, '$movement_fields')) FROM feed_bodies
),
topic AS (
    SELECT message_offset, broker_time::TIMESTAMP AS broker_time, payload,
           if(encode(decode(payload, 'ignore')) = payload, decode(payload, 'ignore'), NULL) AS body,
           try(json_type(body)) AS kind
    FROM topic_messages
),
topic_objects AS (
    SELECT message_offset, broker_time, unnest(json_transform(body, '$movement_fields'))
    FROM topic
    WHERE kind = 'OBJECT'
),
topic_reports AS (
    SELECT try_cast(regexp_extract(COLUMNS('_timestamp$'), '$iso_time') AS TIMESTAMPTZ)::TIMESTAMP,
           COLUMNS(lambda c: c NOT LIKE '%timestamp')
    FROM topic_objects
),
filed AS (
    SELECT written.*,
           coalesce(
               if(coalesce(written.actual_timestamp, '') = '',
                  typed.planned_timestamp, typed.actual_timestamp),
               written.broker_time
           ) AS filed_at,
           strftime(filed_at, '%Y-%m-%d') AS dt, strftime(filed_at, '%H') AS hour
    FROM topic_objects AS written JOIN topic_reports AS typed USING (message_offset)
),
raw AS (
    SELECT file_path, landed_at::TIMESTAMP AS landed_at, line_text,
           file_path[8:17] AS dt, file_path[24:25] AS hour,
           try(json_type(line_text)) IS NOT DISTINCT FROM 'OBJECT' AS is_object
    FROM raw_lines
    WHERE regexp_full_match(file_path, 'raw/dt=\d{4}-\d\d-\d\d/hour=\d\d/[^/]*\.json')
      AND regexp_matches(line_text, '[^ \t\r\n]')
),
raw_reports AS (
    SELECT try_cast(regexp_extract(COLUMNS('_timestamp$'), '$iso_time') AS TIMESTAMPTZ)::TIMESTAMP,
           COLUMNS(lambda c: c NOT LIKE '%timestamp')
    FROM (
        SELECT * EXCLUDE (line_text),
               unnest(json_transform(if(is_object, line_text, '{}'), '$movement_fields'))
        FROM raw
    )
),
processed_reports AS (
    SELECT COLUMNS('_timestamp$')::TIMESTAMP, COLUMNS(lambda c: c NOT LIKE '%timestamp')
    FROM processed_movements
),
processed_hours AS (
    SELECT file_path[14:23] AS dt, file_path[30:31] AS hour,
           count(DISTINCT file_path) AS input_files, count(*) AS input_rows,
           count(*) FILTER (strftime(actual_timestamp, '%Y-%m-%d/hour=%H') <> file_path[14:31])
               AS stray_rows
    FROM processed_reports
    WHERE regexp_full_match(file_path, 'processed/dt=\d{4}-\d\d-\d\d/hour=\d\d/[^/]*\.parquet')
    GROUP BY ALL
),
csv_companies AS (
    SELECT nullif(if(COLUMNS(*) LIKE '"%"', replace((COLUMNS(*))[2:-2], '""', '"'), COLUMNS(*)), '')
    FROM (
        SELECT unnest(regexp_extract(
            line_text, '^("(?:[^"]|"")*"|[^,]*),?("(?:[^"]|"")*"|[^,]*)', ['toc_id', 'company_name']
        ))
        FROM company_csv_lines
        WHERE line_no > (SELECT min(line_no) FROM company_csv_lines)
          AND regexp_matches(line_text, '[^ \t\r\n]')
    )
)
