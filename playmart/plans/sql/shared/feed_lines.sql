-- The lines of both feeds. doc is the line's JSON object, if it is one.
SELECT *, regexp_full_match(raw_line, '[ \t]*') AS is_blank,
       CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{') THEN raw_line END AS doc
FROM (SELECT 'events' AS feed, * FROM event_lines UNION ALL SELECT 'songs', * FROM song_lines)
