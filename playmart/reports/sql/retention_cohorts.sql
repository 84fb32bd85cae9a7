WITH active AS (
    SELECT *, min(active_week) OVER (PARTITION BY se_userid) AS first_week, max(active_week) OVER () AS last_week
    FROM (SELECT DISTINCT se_userid, date_trunc('week', epoch_ms(se_ts))::DATE AS active_week
          FROM stage_events WHERE se_userid IS NOT NULL AND se_ts IS NOT NULL)
), cohorts AS (
    SELECT first_week AS cohort_week, count(DISTINCT se_userid) AS cohort_users,
           unnest(generate_series(0, (last_week - first_week) // 7))::INTEGER AS week_offset
    FROM active
    GROUP BY first_week, last_week
)
SELECT cohort_week, week_offset, cohort_users, count(se_userid) AS active_users,
       active_users / cohort_users AS retention
FROM cohorts LEFT JOIN active ON first_week = cohort_week AND active_week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset, cohort_users
