-- Every event with each catalogue row of its artist name and title.
SELECT *, epoch_ms(se_ts) AS start_time
FROM stage_events JOIN stage_songs ON se_artist = ss_artist_name AND se_song = ss_title
