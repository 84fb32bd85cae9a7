SELECT play_location,
       row_number() OVER (PARTITION BY play_location ORDER BY listeners DESC, play_count DESC, artist_id)::INTEGER
           AS artist_rank,
       artist_id, listeners, play_count,
       (play_count / sum(play_count) OVER (PARTITION BY play_location))
       / (sum(play_count) OVER (PARTITION BY artist_id) / sum(play_count) OVER ()) AS lift
FROM (SELECT se_location AS play_location, ss_artist_id AS artist_id, count(DISTINCT se_userid) AS listeners,
             count(*) AS play_count
      FROM plays WHERE se_location != '' GROUP BY ALL)
QUALIFY artist_rank <= 5
