-- The pairs that have every value that the fact requires.
SELECT *
FROM pairs
WHERE se_ts IS NOT NULL AND se_userid IS NOT NULL AND se_sessionid IS NOT NULL
  AND ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
