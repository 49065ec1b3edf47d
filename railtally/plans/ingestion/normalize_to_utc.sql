SELECT message_offset, COLUMNS('_timestamp$') FROM topic_reports
