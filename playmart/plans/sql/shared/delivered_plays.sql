-- The plays of delivered events against the delivered catalogue.
SELECT se_ts, ss_song_id, epoch_us(s.arrived_at) - epoch_us(e.arrived_at) AS wait_micros
FROM delivered_listens e JOIN delivered_songs s ON se_artist = ss_artist_name AND se_song = ss_title
WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
