-- Bare coordinates are cut from the line, since the JSON reader would rewrite them.
SELECT try_cast(doc ->> 'num_of_songs' AS INTEGER) AS ss_num_of_songs, doc ->> 'artist_id' AS ss_artist_id,
       coalesce(nullif(regexp_extract(doc, '"artist_latitude"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1), ''),
                doc ->> 'artist_latitude') AS ss_artist_latitude,
       coalesce(nullif(regexp_extract(doc, '"artist_longitude"\s*:\s*(-?[0-9][-+.0-9eE]*)', 1), ''),
                doc ->> 'artist_longitude') AS ss_artist_longitude,
       doc ->> 'artist_location' AS ss_artist_location, doc ->> 'artist_name' AS ss_artist_name,
       doc ->> 'song_id' AS ss_song_id, doc ->> 'title' AS ss_title,
       try_cast(doc ->> 'duration' AS DOUBLE) AS ss_duration, try_cast(doc ->> 'year' AS INTEGER) AS ss_year,
       file_path, line_no, arrived_at
FROM line_verdicts
WHERE feed = 'songs' AND verdict = 'good'
