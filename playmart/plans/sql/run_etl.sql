SELECT s_title, count(*) AS play_count
FROM delivered_plays
JOIN (SELECT ss_song_id, min(ss_title) AS s_title
      FROM delivered_songs WHERE ss_artist_id IS NOT NULL GROUP BY ALL) USING (ss_song_id)
GROUP BY ALL
ORDER BY play_count DESC, s_title
LIMIT 1
