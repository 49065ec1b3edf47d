SELECT event_source, count(*) AS record_count FROM fact GROUP BY ALL
