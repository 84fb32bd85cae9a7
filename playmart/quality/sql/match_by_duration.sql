SELECT se_userid, se_sessionid, se_iteminsession, se_ts, ss_song_id AS song_id,
       CASE WHEN isfinite(se_length) AND isfinite(ss_duration) THEN abs(se_length - ss_duration) END
           AS duration_gap,
       count(DISTINCT ss_song_id) OVER (PARTITION BY event_no) AS candidate_songs
FROM (SELECT *, row_number() OVER () AS event_no FROM stage_events)
JOIN stage_songs ON se_artist = ss_artist_name AND se_song = ss_title AND ss_song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_no ORDER BY duration_gap NULLS LAST, ss_song_id) = 1
