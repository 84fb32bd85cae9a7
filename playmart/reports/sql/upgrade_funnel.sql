WITH views AS (
    SELECT min(se_ts) FILTER (se_page = 'Plans') AS step_1, list(se_ts) FILTER (se_page = 'Checkout') AS checkouts,
           list(se_ts) FILTER (se_page = 'Upgrade') AS upgrades
    FROM session_events
    GROUP BY se_userid, se_sessionid
), second AS (
    SELECT *, list_min([ts FOR ts IN checkouts IF ts >= step_1]) AS step_2 FROM views WHERE step_1 IS NOT NULL
), weeks AS (
    SELECT date_trunc('week', epoch_ms(step_1))::DATE AS week_start,
           [count(*), count(step_2), count(*) FILTER (list_max(upgrades) >= step_2)] AS reached
    FROM second
    GROUP BY week_start
)
SELECT week_start, unnest([1, 2, 3]) AS step_no, unnest(['Plans', 'Checkout', 'Upgrade']) AS step_page,
       unnest(reached) AS session_count, unnest(reached) / reached[1] AS conversion
FROM weeks
