SELECT day(epoch_ms(se_ts))::INTEGER AS t_day, count(*) AS event_count FROM stage_events GROUP BY ALL
