SELECT *, sum(event_count) OVER (PARTITION BY event_date ORDER BY days_late)
          / sum(event_count) OVER (PARTITION BY event_date) AS arrived_share
FROM (
    SELECT epoch_ms(se_ts)::DATE AS event_date, (arrived_at::DATE - epoch_ms(se_ts)::DATE)::INTEGER AS days_late,
           count(*) AS event_count
    FROM delivered_events
    WHERE se_ts IS NOT NULL
    GROUP BY ALL
)
