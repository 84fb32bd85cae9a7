SELECT *, epoch_ms(se_ts) AS event_time
FROM stage_events
WHERE se_userid IS NOT NULL AND se_sessionid IS NOT NULL AND se_ts IS NOT NULL
