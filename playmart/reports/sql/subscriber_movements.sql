WITH changes AS (
    SELECT valid_from::DATE AS movement_date, user_level = 'paid' AS pays,
           lag(user_level = 'paid') OVER (PARTITION BY user_id ORDER BY period_no) AS paid_before
    FROM level_periods
)
SELECT *, (sum(first_seen_paying + upgrades - downgrades) OVER (ORDER BY movement_date))::BIGINT AS paying_users
FROM (
    SELECT movement_date, count(*) FILTER (paid_before IS NULL) AS first_seen_paying,
           count(*) FILTER (NOT paid_before) AS upgrades, count(*) FILTER (paid_before) AS downgrades
    FROM changes
    WHERE pays OR paid_before
    GROUP BY movement_date
)
