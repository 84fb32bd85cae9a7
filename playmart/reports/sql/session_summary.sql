SELECT se_userid AS user_id, se_sessionid AS session_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, max(se_ts) - min(se_ts) AS duration_ms, count(*) AS event_count,
       count(se_artist || se_song) AS listen_count, count(*) FILTER (se_status >= 400) AS error_count,
       first(se_page ORDER BY se_ts, se_iteminsession NULLS LAST, se_page NULLS LAST) AS entry_page,
       last(se_page ORDER BY se_ts, se_iteminsession NULLS LAST, se_page NULLS LAST) AS exit_page
FROM session_events
GROUP BY se_userid, se_sessionid
