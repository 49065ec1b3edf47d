SELECT DISTINCT *
FROM (SELECT train_id, event_type, loc_stanox, actual_timestamp FROM topic_reports)
WHERE COLUMNS(*) IS NOT NULL
