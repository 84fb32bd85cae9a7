SELECT week(epoch_ms(se_ts))::INTEGER AS t_week, count(*) AS event_count FROM stage_events GROUP BY ALL
