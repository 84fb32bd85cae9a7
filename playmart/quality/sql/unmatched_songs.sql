WITH folded AS (
    SELECT lower(trim(ss_artist_name, ' ')) AS listed_artist, lower(trim(ss_title, ' ')) AS listed_title
    FROM stage_songs
)
SELECT se_artist, se_song, event_count, listeners,
       CASE WHEN EXISTS (SELECT 1 FROM folded WHERE listed_artist = artist AND listed_title = title) THEN 'spelling'
            WHEN EXISTS (SELECT 1 FROM folded WHERE listed_artist = artist) THEN 'unknown_title'
            ELSE 'unknown_artist' END AS reason
FROM missed_songs
