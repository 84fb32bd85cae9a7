-- The last delivered record of each song id.
SELECT * EXCLUDE (file_path, line_no, arrived_at)
FROM delivered_songs
WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ss_song_id ORDER BY arrived_at DESC, file_path DESC, line_no DESC) = 1
