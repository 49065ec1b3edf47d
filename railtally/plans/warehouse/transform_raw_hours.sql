SELECT * EXCLUDE (file_path, landed_at, is_object) FROM raw_reports
