SELECT feed, file_path, count(*) AS line_count, count(*) FILTER (verdict = 'bad') AS bad_lines,
       min(line_no) FILTER (verdict = 'bad') AS first_bad_line,
       if(bad_lines > 0, 'refused', 'loaded') AS outcome,
       if(bad_lines > 0, 0, count(*) FILTER (verdict = 'good')) AS loaded_rows
FROM line_verdicts
GROUP BY feed, file_path
