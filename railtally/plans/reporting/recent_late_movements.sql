SELECT * FROM fact
WHERE variation_status = 'LATE' AND actual_timestamp_utc::DATE >= DATE '2025-10-25' - 3
