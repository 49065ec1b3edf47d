SELECT message_offset, event_type, actual_timestamp AS actual_timestamp_utc, event_source, train_id,
       variation_status, toc_id, company_name
FROM topic_reports LEFT JOIN operating_companies USING (toc_id)
