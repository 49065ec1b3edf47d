WITH arrivals AS (
    SELECT *
    FROM delays
    WHERE train_terminated = 'true' AND train_id IS NOT NULL AND delay IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY train_id
        ORDER BY actual_timestamp DESC, planned_timestamp DESC, toc_id NULLS LAST
    ) = 1
)
SELECT actual_timestamp::DATE AS actual_date, company_name, count(*) AS train_count,
       count(*) FILTER (delay < 60) AS within_1, count(*) FILTER (delay < 300) AS within_5,
       count(*) FILTER (delay < 600) AS within_10, 100 * within_5 / train_count AS pct_within_5
FROM arrivals LEFT JOIN (SELECT DISTINCT * FROM operating_companies) USING (toc_id)
GROUP BY actual_date, company_name
