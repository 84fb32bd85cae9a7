SELECT p_start_time, p_user_id, p_song_id, s_title, s_artist_id, s_year, s_duration
FROM songplay JOIN songs ON p_song_id = s_song_id
