SELECT * EXCLUDE (file_path, line_no, arrived_at) FROM delivered_songs
