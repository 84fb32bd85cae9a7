SELECT s_title, count(*) AS play_count, count(DISTINCT s_song_id) AS song_count
FROM plays JOIN songs ON ss_song_id = s_song_id
GROUP BY s_title
