SELECT * EXCLUDE (landed_at, is_object) FROM raw_reports
