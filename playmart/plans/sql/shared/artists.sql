SELECT ss_artist_id AS a_artist_id, ss_artist_name AS a_name, ss_artist_location AS a_location,
       ss_artist_latitude AS a_latitude, ss_artist_longitude AS a_longitude
FROM stage_songs
WHERE ss_artist_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY a_artist_id
    ORDER BY a_name NULLS LAST, a_location NULLS LAST, a_latitude NULLS LAST, a_longitude NULLS LAST
) = 1
