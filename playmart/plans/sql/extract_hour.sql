SELECT hour(epoch_ms(se_ts))::INTEGER AS t_hour, count(*) AS event_count FROM stage_events GROUP BY ALL
