WITH incoming AS (SELECT * FROM processed_reports WHERE actual_timestamp IS NOT NULL),
counted AS (
    SELECT actual_timestamp, toc_id, variation_status, true AS was_there,
           date_trunc('hour', actual_timestamp)
               NOT IN (SELECT date_trunc('hour', actual_timestamp) FROM incoming) AS is_there
    FROM reports
    WHERE actual_timestamp IS NOT NULL
    UNION ALL
    SELECT actual_timestamp, toc_id, variation_status, false, true FROM incoming
)
SELECT actual_timestamp::DATE AS actual_date, toc_id, variation_status,
       count(*) FILTER (was_there) AS count_before, count(*) FILTER (is_there) AS count_after
FROM counted
GROUP BY ALL
