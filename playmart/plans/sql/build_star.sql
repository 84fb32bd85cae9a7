SELECT table_name, row_count, row_count AS distinct_keys, used_keys
FROM (
    SELECT 'songplay' AS table_name, count(*) AS row_count, count(*) AS used_keys FROM plays
    UNION ALL SELECT 'users', (SELECT count(*) FROM users), count(DISTINCT se_userid) FROM plays
    UNION ALL SELECT 'songs', (SELECT count(*) FROM songs), count(DISTINCT ss_song_id) FROM plays
    UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), count(DISTINCT ss_artist_id) FROM plays
    UNION ALL SELECT 'time_table', count(*), count(*) FROM time_table
)
