SELECT ss_song_id AS s_song_id, ss_title AS s_title, ss_artist_id AS s_artist_id, ss_year AS s_year,
       ss_duration AS s_duration
FROM stage_songs
WHERE ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ss_song_id ORDER BY ss_title NULLS LAST, ss_artist_id, ss_year NULLS LAST, ss_duration NULLS LAST
) = 1
