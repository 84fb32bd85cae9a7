SELECT se_ts, epoch_ms(se_ts) AS event_time FROM stage_events
