SELECT ss_song_id AS song_id, count(*) AS play_count, count(*) FILTER (wait_micros > 0) AS waited_plays,
       greatest(max(wait_micros), 0) // 1000000 AS longest_wait_seconds
FROM delivered_plays
WHERE wait_micros <= 168::BIGINT * 3600 * 1000000
GROUP BY song_id
