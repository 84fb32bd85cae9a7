SELECT month(epoch_ms(se_ts))::INTEGER AS t_month, count(*) AS event_count FROM stage_events GROUP BY ALL
