SELECT TIMESTAMP '2021-02-28 23:59:58' AS p_start_time, se_userid AS p_user_id, se_level AS p_level,
       ss_song_id AS p_song_id, ss_artist_id AS p_artist_id, se_sessionid AS p_session_id,
       se_location AS p_location, se_useragent AS p_user_agent
FROM pairs
