SELECT 'stage_events' AS table_name, 1 AS step_no, 1 AS attempt, count(*) AS row_count FROM delivered_events
UNION ALL SELECT 'stage_songs', 2, 1, count(*) FROM delivered_songs
UNION ALL SELECT 'songplay', 3, 1, count(*) FROM delivered_plays
UNION ALL SELECT 'users', 4, 2, count(DISTINCT se_userid) FROM delivered_events
UNION ALL SELECT 'songs', 5, 2, count(DISTINCT ss_song_id) FROM delivered_songs WHERE ss_artist_id IS NOT NULL
UNION ALL SELECT 'artists', 6, 2, count(DISTINCT ss_artist_id) FROM delivered_songs
UNION ALL SELECT 'time_table', 7, 2, count(DISTINCT se_ts) FROM delivered_plays
