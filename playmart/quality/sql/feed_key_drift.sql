WITH members AS (
    SELECT feed, file_path, arrived_at, member.key AS json_key,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM feed_lines, json_each(doc) AS member
)
SELECT feed, json_key, json_type, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       min(arrived_at) AS first_seen,
       if(feed = 'events',
          json_key IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
                       'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
                       'userAgent', 'userId'),
          json_key IN ('num_of_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
                       'artist_name', 'song_id', 'title', 'duration', 'year')) AS is_mapped
FROM members
GROUP BY feed, json_key, json_type
