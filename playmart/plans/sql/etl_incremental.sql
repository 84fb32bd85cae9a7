WITH added AS (
    SELECT se_ts
    FROM delivered_listens JOIN revised_catalogue ON se_artist = ss_artist_name AND se_song = ss_title
    WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
), new_artists AS (
    SELECT ss_artist_id AS a_artist_id, ss_artist_name AS a_name, ss_artist_location AS a_location,
           ss_artist_latitude AS a_latitude, ss_artist_longitude AS a_longitude
    FROM revised_catalogue
    WHERE ss_artist_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY a_artist_id
        ORDER BY a_name NULLS LAST, a_location NULLS LAST, a_latitude NULLS LAST, a_longitude NULLS LAST
    ) = 1
)
SELECT 'stage_events' AS table_name, count(*) AS rows_before,
       count(*) + (SELECT count(*) FROM delivered_events) AS rows_after, 0::BIGINT AS rows_changed
FROM stage_events
UNION ALL
SELECT 'stage_songs', count(*), (SELECT count(*) FROM revised_catalogue), 0 FROM stage_songs
UNION ALL
SELECT 'songplay', count(*), count(*) + (SELECT count(*) FROM added), 0 FROM plays
UNION ALL
SELECT 'users', count(*) FILTER (change_type != 'inserted'), count(*), count(*) FILTER (change_type = 'updated')
FROM merged_users
UNION ALL
SELECT 'songs', count(*) FILTER (change_type != 'inserted'), count(*), count(*) FILTER (change_type = 'updated')
FROM merged_songs
UNION ALL
SELECT 'artists', count(o.a_artist_id), count(*),
       count(*) FILTER (o.a_artist_id = n.a_artist_id AND o IS DISTINCT FROM n)
FROM artists o FULL JOIN new_artists n ON o.a_artist_id = n.a_artist_id
UNION ALL
SELECT 'time_table', count(*), (SELECT count(*) FROM (SELECT se_ts FROM plays UNION SELECT se_ts FROM added)), 0
FROM time_table
