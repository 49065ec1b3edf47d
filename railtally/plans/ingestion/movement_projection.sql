SELECT * EXCLUDE (received_at) FROM feed_movements
