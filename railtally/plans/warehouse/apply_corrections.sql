SELECT train_id, loc_stanox, event_type, planned_timestamp, actual_timestamp, variation_status,
       correction_ind IS NOT DISTINCT FROM 'true' AS corrected,
       count(*) OVER same_event AS report_count
FROM reports
WHERE COLUMNS(['train_id', 'loc_stanox', 'event_type', 'planned_timestamp']) IS NOT NULL
WINDOW same_event AS (PARTITION BY train_id, loc_stanox, event_type, planned_timestamp)
QUALIFY row_number() OVER (
    same_event ORDER BY corrected DESC, actual_timestamp DESC NULLS LAST, variation_status NULLS LAST
) = 1
