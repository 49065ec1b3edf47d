SELECT event_type, actual_timestamp AS actual_timestamp_utc, event_source, train_id,
       variation_status, toc_id,
       list_sort(list_distinct([
           if(event_type IS NULL, 'not_null:event_type', NULL),
           if(actual_timestamp IS NULL, 'not_null:actual_timestamp_utc', NULL),
           if(train_id IS NULL, 'not_null:train_id', NULL),
           if(variation_status IS NULL, 'not_null:variation_status', NULL),
           if(toc_id IS NULL, 'not_null:toc_id', NULL),
           if(event_type NOT IN ('ARRIVAL', 'DEPARTURE'), 'accepted_values:event_type', NULL),
           if(variation_status NOT IN ('ON TIME', 'LATE', 'EARLY', 'OFF ROUTE'),
              'accepted_values:variation_status', NULL)
       ])) AS failed_checks
FROM reports
WHERE failed_checks <> []
