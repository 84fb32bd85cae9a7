WITH homes AS (
    SELECT a_artist_id, try_cast(a_latitude AS DOUBLE) AS latitude, try_cast(a_longitude AS DOUBLE) AS longitude,
           regexp_full_match(a_latitude || ' ' || a_longitude, '-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?')
           AND abs(latitude) <= 90 AND abs(longitude) <= 180 AS is_usable
    FROM artists
)
SELECT if(is_usable, floor(latitude / 5) * 5, NULL)::INTEGER AS cell_latitude,
       if(is_usable, floor(longitude / 5) * 5, NULL)::INTEGER AS cell_longitude,
       count(DISTINCT a_artist_id) AS artist_count, count(se_userid) AS play_count,
       count(DISTINCT se_userid) AS listeners
FROM homes LEFT JOIN plays ON a_artist_id = ss_artist_id
GROUP BY ALL
