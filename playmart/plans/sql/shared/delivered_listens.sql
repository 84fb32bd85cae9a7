-- The delivered events that have every value that the fact requires.
SELECT *, epoch_ms(se_ts) AS start_time
FROM delivered_events
WHERE se_ts IS NOT NULL AND se_userid IS NOT NULL AND se_sessionid IS NOT NULL
