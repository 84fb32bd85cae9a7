WITH marked AS (
    SELECT *, se_ts - lag(se_ts) OVER (PARTITION BY se_userid ORDER BY se_ts) > 30 * 60 * 1000 AS is_cut
    FROM stage_events
    WHERE se_userid IS NOT NULL AND se_ts IS NOT NULL
)
SELECT se_userid AS user_id, epoch_ms(min(se_ts)) AS first_event, epoch_ms(max(se_ts)) AS last_event,
       count(*) AS event_count, count(se_artist || se_song) AS listen_count
FROM (SELECT *, count(*) FILTER (is_cut) OVER (PARTITION BY se_userid ORDER BY se_ts) AS visit_no FROM marked)
GROUP BY se_userid, visit_no
