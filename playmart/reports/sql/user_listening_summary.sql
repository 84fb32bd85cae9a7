WITH totals AS (
    SELECT u_user_id AS user_id, count(se_ts) AS play_count, count(DISTINCT ss_song_id) AS song_count,
           count(DISTINCT start_time::DATE) AS active_days, min(start_time) AS first_play,
           max(start_time) AS last_play
    FROM users LEFT JOIN plays ON u_user_id = se_userid
    GROUP BY ALL
), runs AS (
    SELECT user_id, play_date - row_number() OVER (PARTITION BY user_id ORDER BY play_date)::INTEGER AS run
    FROM (SELECT DISTINCT se_userid AS user_id, start_time::DATE AS play_date FROM plays)
), streaks AS (
    SELECT user_id, max(n) AS streak FROM (SELECT user_id, run, count(*) AS n FROM runs GROUP BY ALL) GROUP BY ALL
), favourites AS (
    SELECT se_userid AS user_id, ss_artist_id, count(*) AS n
    FROM plays
    GROUP BY se_userid, ss_artist_id
    QUALIFY row_number() OVER (PARTITION BY se_userid ORDER BY n DESC, ss_artist_id) = 1
)
SELECT user_id, play_count, song_count, active_days, coalesce(streak, 0) AS longest_streak, first_play, last_play,
       ss_artist_id AS top_artist_id, coalesce(n, 0) AS top_artist_plays
FROM totals LEFT JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
