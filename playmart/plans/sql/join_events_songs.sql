SELECT * EXCLUDE (start_time) FROM pairs
