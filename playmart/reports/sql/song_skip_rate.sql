WITH listens AS (
    SELECT *, lead(se_ts) OVER (
               PARTITION BY se_userid, se_sessionid
               ORDER BY se_ts, se_iteminsession NULLS LAST, se_artist, se_song, se_length NULLS LAST
           ) - se_ts AS heard_ms
    FROM (SELECT DISTINCT se_userid, se_sessionid, se_ts, se_iteminsession, se_artist, se_song, se_length
          FROM session_events WHERE se_artist IS NOT NULL AND se_song IS NOT NULL)
)
SELECT se_artist, se_song, count(*) AS judged_listens,
       count(*) FILTER (heard_ms < 500 * se_length) AS skipped_listens,
       skipped_listens / judged_listens AS skip_rate
FROM listens
WHERE heard_ms IS NOT NULL AND isfinite(se_length) AND se_length > 0
GROUP BY se_artist, se_song
