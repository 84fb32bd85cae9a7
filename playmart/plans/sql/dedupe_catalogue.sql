SELECT * EXCLUDE (a_artist_id) FROM songs JOIN artists ON s_artist_id = a_artist_id
