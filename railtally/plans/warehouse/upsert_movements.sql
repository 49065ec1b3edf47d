WITH candidates AS (
    SELECT *, false AS is_new FROM reports
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM processed_reports
)
SELECT train_id, loc_stanox, event_type, planned_timestamp, actual_timestamp, variation_status,
       correction_ind IS NOT DISTINCT FROM 'true' AS corrected,
       CASE WHEN bool_and(is_new) OVER same_event THEN 'inserted' WHEN is_new THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM candidates
WHERE COLUMNS(['train_id', 'loc_stanox', 'event_type', 'planned_timestamp']) IS NOT NULL
WINDOW same_event AS (PARTITION BY train_id, loc_stanox, event_type, planned_timestamp)
QUALIFY row_number() OVER (
    same_event
    ORDER BY corrected DESC, actual_timestamp DESC NULLS LAST, variation_status NULLS LAST, is_new
) = 1
