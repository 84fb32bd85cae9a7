WITH rebuilt AS (
    SELECT ss_song_id
    FROM session_events JOIN revised_catalogue ON se_artist = ss_artist_name AND se_song = ss_title
    WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
)
SELECT ss_song_id AS song_id, count(*) FILTER (is_stored) AS stored_plays,
       count(*) FILTER (NOT is_stored) AS rebuilt_plays
FROM (SELECT ss_song_id, true AS is_stored FROM plays UNION ALL SELECT ss_song_id, false FROM rebuilt)
GROUP BY song_id
HAVING stored_plays != rebuilt_plays
