-- One sweep over all starts, ends and full hours.
WITH listens AS (
    SELECT se_ts AS first_ms, se_ts + 1000 * ceil(se_length)::BIGINT AS end_ms
    FROM stage_events
    WHERE se_artist IS NOT NULL AND se_song IS NOT NULL AND se_ts IS NOT NULL
      AND se_length > 0 AND se_length <= 86400
), sweep AS (
    SELECT instant, count(*) FILTER (change = 1) AS started, sum(sum(change)) OVER (ORDER BY instant) AS running
    FROM (SELECT first_ms AS instant, 1 AS change FROM listens
          UNION ALL SELECT end_ms, -1 FROM listens
          UNION ALL SELECT unnest(range(first_ms - first_ms % 3600000, end_ms, 3600000)), 0 FROM listens)
    GROUP BY instant
)
SELECT date_trunc('hour', epoch_ms(instant)) AS hour_start, sum(started)::BIGINT AS started_listens,
       max(running)::BIGINT AS peak_listens, epoch_ms(first(instant ORDER BY running DESC, instant)) AS peak_at
FROM sweep
GROUP BY hour_start
HAVING max(running) > 0
