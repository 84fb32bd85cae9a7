WITH steps AS (
    SELECT se_artist AS from_artist, se_song AS from_song,
           lead(se_artist) OVER own AS to_artist, lead(se_song) OVER own AS to_song
    FROM session_events
    WHERE se_artist IS NOT NULL AND se_song IS NOT NULL
    WINDOW own AS (
        PARTITION BY se_userid, se_sessionid ORDER BY se_ts, se_iteminsession NULLS LAST, se_artist, se_song
    )
)
SELECT from_artist, from_song,
       row_number() OVER (origin ORDER BY transition_count DESC, to_artist, to_song)::INTEGER AS next_rank,
       to_artist, to_song, transition_count, transition_count / sum(transition_count) OVER origin AS probability
FROM (SELECT *, count(*) AS transition_count
      FROM steps WHERE from_artist != to_artist OR from_song != to_song GROUP BY ALL)
WINDOW origin AS (PARTITION BY from_artist, from_song)
QUALIFY next_rank <= 5
