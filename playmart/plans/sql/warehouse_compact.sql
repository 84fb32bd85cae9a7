WITH appended AS (
    SELECT (SELECT count(*) FROM plays) + row_number() OVER (ORDER BY date_trunc('week', arrived_at), se_ts) AS id,
           start_time
    FROM new_plays
)
SELECT start_time::DATE AS play_date, count(*) AS play_count, min(id) AS least_id, max(id) AS greatest_id,
       sum(id)::BIGINT AS id_sum, count(DISTINCT start_time) AS time_rows
FROM (SELECT p_songplay_id AS id, p_start_time AS start_time FROM songplay UNION ALL SELECT * FROM appended)
GROUP BY play_date
