SELECT (SELECT count(*) FROM plays) + row_number() OVER (
           ORDER BY se_ts, se_userid, se_sessionid, se_iteminsession NULLS LAST, ss_song_id,
                    se_level NULLS LAST, ss_artist_id, se_location NULLS LAST, se_useragent NULLS LAST
       ) AS p_songplay_id,
       event_time AS p_start_time, se_userid AS p_user_id, se_level AS p_level, ss_song_id AS p_song_id,
       ss_artist_id AS p_artist_id, se_sessionid AS p_session_id, se_location AS p_location,
       se_useragent AS p_user_agent
FROM (SELECT * FROM session_events ANTI JOIN plays USING (se_artist, se_song))
JOIN revisions ON se_artist = ss_artist_name AND se_song = ss_title
