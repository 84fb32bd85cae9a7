SELECT epoch_ms(se_ts)::DATE AS event_date, count(*) AS row_count, count(se_artist || se_song) AS listen_count,
       count(DISTINCT se_userid) AS user_count
FROM delivered_events
GROUP BY event_date
