SELECT event_type, actual_timestamp AS actual_timestamp_utc, event_source, train_id,
       variation_status, toc_id
FROM reports
