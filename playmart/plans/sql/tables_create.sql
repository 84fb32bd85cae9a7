SELECT 'stage_events' AS table_name, 18 AS column_count, 'se_artist' AS first_column, count(*) AS row_count
FROM stage_events
UNION ALL SELECT 'stage_songs', 10, 'ss_num_of_songs', count(*) FROM stage_songs
UNION ALL VALUES ('songplay', 9, 'p_songplay_id', 0), ('users', 5, 'u_user_id', 0), ('songs', 5, 's_song_id', 0),
                 ('artists', 5, 'a_artist_id', 0), ('time_table', 7, 't_start_time', 0)
