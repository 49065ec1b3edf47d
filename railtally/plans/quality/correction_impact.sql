WITH ranked AS (
    SELECT *, row_number() OVER (
               PARTITION BY train_id, loc_stanox, event_type, planned_timestamp
               ORDER BY correction_ind IS DISTINCT FROM 'true', actual_timestamp DESC NULLS LAST,
                        variation_status NULLS LAST
           ) = 1 AS is_best
    FROM reports
    WHERE COLUMNS(['train_id', 'loc_stanox', 'event_type', 'planned_timestamp']) IS NOT NULL
)
SELECT planned_timestamp::DATE AS planned_date, count(*) AS report_count,
       count(*) FILTER (is_best) AS event_count,
       100 * count(*) FILTER (variation_status = 'ON TIME') / report_count AS pct_reports_on_time,
       100 * count(*) FILTER (variation_status = 'ON TIME' AND is_best) / event_count
           AS pct_events_on_time
FROM ranked
GROUP BY planned_date
