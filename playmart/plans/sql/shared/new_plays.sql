-- The plays of delivered events against the staged catalogue.
SELECT *
FROM delivered_listens JOIN stage_songs ON se_artist = ss_artist_name AND se_song = ss_title
WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
