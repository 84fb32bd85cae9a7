WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY play_count DESC, song_id) AS place
    FROM (SELECT date_trunc('week', start_time)::DATE AS week_start, ss_song_id AS song_id, count(*) AS play_count
          FROM plays GROUP BY ALL)
)
SELECT c.week_start, c.place::INTEGER AS chart_rank, c.song_id, c.play_count, p.place AS previous_rank,
       count(*) OVER (PARTITION BY c.song_id ORDER BY c.week_start) AS weeks_on_chart
FROM ranked c LEFT JOIN ranked p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
WHERE c.place <= 40
