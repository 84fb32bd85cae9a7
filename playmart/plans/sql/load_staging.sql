SELECT 'stage_' || feed AS table_name, count(verdict) AS line_count,
       count(*) FILTER (verdict = 'blank') AS blank_lines, count(*) FILTER (verdict = 'bad') AS bad_lines,
       count(*) FILTER (verdict = 'good') AS loaded_rows
FROM (VALUES ('events'), ('songs')) AS feeds(feed) LEFT JOIN line_verdicts USING (feed)
GROUP BY feed
