WITH written AS (
    SELECT * FROM topic_objects
    UNPIVOT INCLUDE NULLS (written FOR field_name IN (COLUMNS('_timestamp$')))
),
typed AS (
    SELECT * FROM topic_reports
    UNPIVOT INCLUDE NULLS (instant FOR field_name IN (COLUMNS('_timestamp$')))
),
clocks AS (
    SELECT field_name, written.written, instant,
           regexp_extract(written.written, '^.{11}[\d:.]+') AS clock
    FROM written JOIN typed USING (message_offset, field_name)
)
SELECT field_name,
       CASE WHEN coalesce(written, '') IN ('', 'None') THEN 'missing'
            WHEN instant IS NULL THEN 'invalid'
            WHEN clock = written THEN 'no_offset'
            WHEN try_cast(clock AS TIMESTAMP) = timezone('Europe/London', timezone('UTC', instant))
                THEN 'london'
            ELSE 'other_offset' END AS form,
       count(*) AS value_count, min(instant) AS earliest, max(instant) AS latest
FROM clocks
GROUP BY ALL
