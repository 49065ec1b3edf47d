SELECT * FROM processed_hours
