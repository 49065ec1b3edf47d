SELECT message_offset, dt, hour, strftime(filed_at, '%Y%m%d%H') AS partition_id FROM filed
