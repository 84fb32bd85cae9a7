SELECT year(epoch_ms(se_ts))::INTEGER AS t_year, count(*) AS event_count FROM stage_events GROUP BY ALL
