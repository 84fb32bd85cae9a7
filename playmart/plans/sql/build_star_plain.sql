SELECT *, if(violating_rows > 0, 0, offered_rows) AS stored_rows,
       CASE WHEN table_name IN ('songplay', 'time_table') AND stored_rows > 0
            THEN TIMESTAMP '2021-02-28 23:59:58' END AS start_time
FROM (
    SELECT 'songplay' AS table_name, count(*) AS offered_rows,
           count(*) FILTER (se_userid IS NULL OR se_sessionid IS NULL
                            OR ss_song_id IS NULL OR ss_artist_id IS NULL) AS violating_rows
    FROM pairs
    UNION ALL SELECT 'users', count(*), count(*) FILTER (se_userid IS NULL) FROM stage_events
    UNION ALL SELECT 'songs', count(*), count(*) FILTER (ss_song_id || ss_artist_id IS NULL) FROM stage_songs
    UNION ALL SELECT 'artists', count(*), count(*) FILTER (ss_artist_id IS NULL) FROM stage_songs
    UNION ALL SELECT 'time_table', 1, 0
)
