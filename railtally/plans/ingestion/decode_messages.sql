SELECT * EXCLUDE (broker_time) FROM topic_objects
