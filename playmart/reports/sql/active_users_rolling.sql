WITH active AS (
    SELECT *, active_date = min(active_date) OVER (PARTITION BY se_userid) AS is_new
    FROM (SELECT DISTINCT se_userid, epoch_ms(se_ts)::DATE AS active_date
          FROM stage_events WHERE se_userid IS NOT NULL AND se_ts IS NOT NULL)
), calendar AS (
    SELECT unnest(generate_series(min(active_date), max(active_date), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active
)
SELECT activity_date, count(*) FILTER (active_date = activity_date) AS daily_users,
       count(DISTINCT se_userid) FILTER (active_date > activity_date - 7) AS weekly_users,
       count(DISTINCT se_userid) AS monthly_users,
       count(*) FILTER (active_date = activity_date AND is_new) AS new_users,
       daily_users / nullif(monthly_users, 0) AS stickiness
FROM calendar LEFT JOIN active ON active_date BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
