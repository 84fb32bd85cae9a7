SELECT *, 0::BIGINT AS row_count
FROM (VALUES ('stage_events', 18, 'se_artist'), ('stage_songs', 10, 'ss_num_of_songs'),
             ('songplay', 9, 'p_songplay_id'), ('users', 5, 'u_user_id'), ('songs', 5, 's_song_id'),
             ('artists', 5, 'a_artist_id'), ('time_table', 7, 't_start_time')
     ) AS shapes(table_name, column_count, first_column)
