SELECT month_start, ss_artist_id AS artist_id, a_name AS artist_name, count(*) AS play_count,
       count(*) FILTER (se_level = 'paid') AS paid_plays, count(DISTINCT ss_song_id) AS song_count,
       count(DISTINCT se_userid) AS listeners, count(DISTINCT se_userid) FILTER (is_first) AS new_listeners,
       count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS play_share
FROM (SELECT *, date_trunc('month', start_time)::DATE AS month_start,
             se_ts = min(se_ts) OVER (PARTITION BY ss_artist_id, se_userid) AS is_first
      FROM plays)
JOIN artists ON ss_artist_id = a_artist_id
GROUP BY month_start, ss_artist_id, a_name
