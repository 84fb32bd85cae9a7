SELECT table_name, unnest(names) AS column_name, offered_rows, offered_rows - unnest(filled) AS null_rows,
       offered_rows = unnest(filled) AS passed
FROM (
    SELECT 'songplay' AS table_name, count(*) AS offered_rows,
           ['p_start_time', 'p_user_id', 'p_song_id', 'p_artist_id', 'p_session_id'] AS names,
           [count(se_ts), count(se_userid), count(ss_song_id), count(ss_artist_id), count(se_sessionid)] AS filled
    FROM pairs
    UNION ALL SELECT 'users', count(*), ['u_user_id'], [count(se_userid)] FROM stage_events
    UNION ALL SELECT 'songs', count(*), ['s_song_id', 's_artist_id'], [count(ss_song_id), count(ss_artist_id)]
              FROM stage_songs
    UNION ALL SELECT 'artists', count(*), ['a_artist_id'], [count(ss_artist_id)] FROM stage_songs
)
