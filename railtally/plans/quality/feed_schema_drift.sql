WITH expected AS (
    SELECT column_name AS key_name, true AS listed FROM (DESCRIBE movements)
),
found AS (
    SELECT entry.key AS key_name, count(*) AS present,
           count(*) FILTER (entry.type = 'NULL' OR entry.value::VARCHAR = '""') AS empty,
           count(*) FILTER (entry.type NOT IN ('NULL', 'VARCHAR')) AS non_text,
           min(received_at) AS first_seen
    FROM feed_bodies, json_each(body) AS entry
    GROUP BY ALL
)
SELECT key_name, listed IS NOT NULL AS known, coalesce(present, 0) AS present_count,
       (SELECT count(*) FROM feed_bodies) - present_count AS absent_count,
       coalesce(empty, 0) AS empty_count, coalesce(non_text, 0) AS non_text_count, first_seen
FROM found FULL JOIN expected USING (key_name)
