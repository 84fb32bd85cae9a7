SELECT dayofweek(epoch_ms(se_ts))::INTEGER AS t_weekday, count(*) AS event_count FROM stage_events GROUP BY ALL
