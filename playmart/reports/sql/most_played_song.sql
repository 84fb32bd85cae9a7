SELECT s_title, count(*) AS play_count
FROM plays JOIN songs ON ss_song_id = s_song_id
GROUP BY s_title
ORDER BY play_count DESC, s_title
LIMIT 1
