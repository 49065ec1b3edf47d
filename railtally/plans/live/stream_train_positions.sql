SELECT train_id, actual_timestamp AS last_seen_at, event_type, loc_stanox, variation_status, toc_id,
       count(*) OVER train AS report_count
FROM reports
WHERE train_id IS NOT NULL AND actual_timestamp IS NOT NULL
WINDOW train AS (PARTITION BY train_id)
QUALIFY row_number() OVER (
    train ORDER BY actual_timestamp DESC, event_type DESC NULLS LAST, loc_stanox DESC NULLS LAST,
                   variation_status DESC NULLS LAST, toc_id DESC NULLS LAST
) = 1
