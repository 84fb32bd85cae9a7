-- The song dimension after the delivery, compared with the staged one.
WITH latest AS (
    SELECT * FROM songs ANTI JOIN revisions ON s_song_id = ss_song_id
    UNION ALL
    SELECT ss_song_id, ss_title, ss_artist_id, ss_year, ss_duration FROM revisions
)
SELECT n.*, CASE WHEN o.s_song_id IS NULL THEN 'inserted'
                 WHEN n IS DISTINCT FROM o THEN 'updated'
                 ELSE 'unchanged' END AS change_type
FROM latest n LEFT JOIN songs o ON n.s_song_id = o.s_song_id
