SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY play_count DESC, s_title)::INTEGER AS title_rank,
       s_title, play_count
FROM (SELECT date_trunc('hour', start_time) AS hour_start, s_title, count(*) AS play_count
      FROM plays JOIN songs ON ss_song_id = s_song_id GROUP BY ALL)
QUALIFY title_rank <= 3
