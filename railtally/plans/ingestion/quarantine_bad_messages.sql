SELECT message_offset, broker_time, coalesce(octet_length(payload), 0) AS payload_bytes,
       CASE WHEN payload IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
            WHEN body IS NULL THEN 'invalid_utf8'
            WHEN kind IS NULL THEN 'invalid_json'
            ELSE 'not_object' END AS reason
FROM topic
WHERE kind IS DISTINCT FROM 'OBJECT'
