SELECT *, row_number() OVER by_plays AS song_rank,
       sum(play_count) OVER by_plays / nullif(sum(play_count) OVER (), 0) AS cumulative_share
FROM (SELECT s_song_id AS song_id, count(ss_song_id) AS play_count
      FROM songs LEFT JOIN plays ON s_song_id = ss_song_id GROUP BY ALL)
WINDOW by_plays AS (ORDER BY play_count DESC, song_id)
