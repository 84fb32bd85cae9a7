SELECT * FROM merged_songs
