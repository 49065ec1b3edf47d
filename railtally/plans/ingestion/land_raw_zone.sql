SELECT dt, hour, train_id, toc_id, event_type, variation_status, actual_timestamp, planned_timestamp
FROM filed
