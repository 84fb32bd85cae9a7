SELECT * FROM stage_events
