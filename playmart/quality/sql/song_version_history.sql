WITH changes AS (
    SELECT *, (ss_title, ss_artist_id, ss_artist_name, ss_year, ss_duration) AS version
    FROM delivered_songs
    WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY ss_song_id ORDER BY arrived_at, file_path, line_no)
)
SELECT ss_song_id, (row_number() OVER arrivals)::INTEGER AS version_no, ss_title, ss_artist_id, ss_artist_name,
       ss_year, ss_duration, arrived_at AS valid_from, lead(arrived_at) OVER arrivals AS valid_to
FROM changes
WINDOW arrivals AS (PARTITION BY ss_song_id ORDER BY arrived_at, file_path, line_no)
