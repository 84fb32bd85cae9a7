SELECT *
FROM (
    SELECT 'users' AS table_name, se_userid::VARCHAR AS key_value, count(*) AS row_count,
           count(DISTINCT (se_firstname, se_lastname, se_gender, se_level)) AS variants
    FROM stage_events GROUP BY se_userid
    UNION ALL
    SELECT 'songs', ss_song_id, count(*), count(DISTINCT (ss_title, ss_artist_id, ss_year, ss_duration))
    FROM stage_songs GROUP BY ss_song_id
    UNION ALL
    SELECT 'artists', ss_artist_id, count(*),
           count(DISTINCT (ss_artist_name, ss_artist_location, ss_artist_latitude, ss_artist_longitude))
    FROM stage_songs GROUP BY ss_artist_id
)
WHERE key_value IS NOT NULL AND row_count > 1
