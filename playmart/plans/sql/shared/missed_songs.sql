-- The played names that the catalogue lacks, also in folded form.
SELECT se_artist, se_song, count(*) AS event_count, count(DISTINCT se_userid) AS listeners,
       lower(trim(se_artist, ' ')) AS artist, lower(trim(se_song, ' ')) AS title
FROM stage_events ANTI JOIN stage_songs ON se_artist = ss_artist_name AND se_song = ss_title
WHERE se_artist IS NOT NULL AND se_song IS NOT NULL
GROUP BY se_artist, se_song
