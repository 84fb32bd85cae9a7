WITH heard AS (
    SELECT date_trunc('month', start_time)::DATE AS month_start, ss_artist_id AS artist_id, se_userid,
           count(*) AS play_count
    FROM plays
    WHERE se_level = 'paid'
    GROUP BY ALL
), shares AS (
    SELECT *, floor(play_count / sum(play_count) OVER (PARTITION BY month_start, se_userid) * 1e8) AS parts,
           sum(play_count) OVER (PARTITION BY month_start) AS month_plays,
           count(DISTINCT se_userid) OVER (PARTITION BY month_start) AS fees
    FROM heard
)
SELECT month_start, artist_id, sum(play_count)::BIGINT AS paid_plays, count(*) AS paying_listeners,
       sum(play_count) / month_plays AS pooled_share, sum(parts) / 1e8 / fees AS listener_share
FROM shares
GROUP BY month_start, artist_id, month_plays, fees
