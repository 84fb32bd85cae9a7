SELECT feed, file_path, line_no, if(doc IS NULL, 'not_an_object', 'bad_number') AS reason, column_name, raw_line
FROM line_verdicts
WHERE verdict = 'bad'
