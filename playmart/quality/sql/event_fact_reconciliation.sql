WITH classified AS (
    SELECT epoch_ms(se_ts)::DATE AS event_date, se_artist IS NOT NULL AND se_song IS NOT NULL AS is_named,
           (SELECT count(*) FROM stage_songs WHERE ss_artist_name = se_artist AND ss_title = se_song) AS matches,
           (SELECT count(ss_song_id || ss_artist_id) FROM stage_songs
            WHERE ss_artist_name = se_artist AND ss_title = se_song)
           * (se_ts IS NOT NULL AND se_userid IS NOT NULL AND se_sessionid IS NOT NULL)::INTEGER AS yielded
    FROM stage_events
)
SELECT event_date, count(*) AS event_count, count(*) FILTER (NOT is_named) AS no_song,
       count(*) FILTER (is_named AND matches = 0) AS unmatched,
       count(*) FILTER (matches > 0 AND yielded = 0) AS incomplete, count(*) FILTER (yielded = 1) AS one_play,
       count(*) FILTER (yielded > 1) AS several_plays, sum(yielded)::BIGINT AS play_count
FROM classified
GROUP BY event_date
