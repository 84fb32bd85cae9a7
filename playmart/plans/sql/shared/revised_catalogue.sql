-- The staged catalogue after the delivery.
SELECT * FROM stage_songs ANTI JOIN revisions USING (ss_song_id) UNION ALL SELECT * FROM revisions
