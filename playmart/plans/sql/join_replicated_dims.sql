SELECT p_start_time, p_user_id, s_title, a_name, t_hour, t_day, t_week, t_month, t_year, t_weekday
FROM songplay
JOIN songs ON p_song_id = s_song_id
JOIN artists ON p_artist_id = a_artist_id
JOIN time_table ON p_start_time = t_start_time
