SELECT 'stage_events' AS table_name, count(*) AS dropped_rows, false AS is_left FROM stage_events
UNION ALL SELECT 'stage_songs', count(*), false FROM stage_songs
UNION ALL SELECT unnest(['songplay', 'users', 'songs', 'artists', 'time_table']), 0, false
