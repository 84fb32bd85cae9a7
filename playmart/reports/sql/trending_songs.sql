WITH daily AS (
    SELECT ss_song_id AS song_id, start_time::DATE AS play_date, count(*) AS play_count,
           count(DISTINCT se_userid) AS listeners
    FROM plays GROUP BY ALL
)
SELECT *, 7 * play_count / nullif(prior_plays, 0) AS growth
FROM (
    SELECT d.song_id, d.play_date, d.play_count, coalesce(sum(p.play_count), 0)::BIGINT AS prior_plays, d.listeners
    FROM daily d LEFT JOIN daily p ON p.song_id = d.song_id AND d.play_date - p.play_date BETWEEN 1 AND 7
    GROUP BY ALL
)
WHERE play_count >= 5 AND 7 * play_count >= 3 * prior_plays
  AND play_date >= (SELECT min(play_date) + 7 FROM daily)
