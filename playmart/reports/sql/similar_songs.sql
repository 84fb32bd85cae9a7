WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY ss_song_id) AS sessions
    FROM (SELECT DISTINCT se_userid, se_sessionid, ss_song_id FROM plays)
)
SELECT a.ss_song_id AS song_id,
       row_number() OVER (
           PARTITION BY a.ss_song_id ORDER BY count(*) * count(*) / b.sessions DESC, b.ss_song_id
       )::INTEGER AS neighbour_rank,
       b.ss_song_id AS neighbour_id, count(*) AS shared_sessions,
       count(*) / sqrt(a.sessions * b.sessions) AS similarity
FROM heard a JOIN heard b USING (se_userid, se_sessionid)
WHERE a.ss_song_id != b.ss_song_id
GROUP BY a.ss_song_id, a.sessions, b.ss_song_id, b.sessions
HAVING count(*) >= 2
QUALIFY neighbour_rank <= 10
