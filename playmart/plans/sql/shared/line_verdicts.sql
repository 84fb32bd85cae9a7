-- Every line with its verdict and its first unfit numeric column.
WITH numeric_columns(feed, column_no, column_name, json_key, kind) AS (
    VALUES ('events', 1, 'se_iteminsession', 'itemInSession', 'int'),
           ('events', 2, 'se_length', 'length', 'double'),
           ('events', 3, 'se_registration', 'registration', 'double'),
           ('events', 4, 'se_sessionid', 'sessionId', 'bigint'),
           ('events', 5, 'se_status', 'status', 'int'),
           ('events', 6, 'se_ts', 'ts', 'bigint'),
           ('events', 7, 'se_userid', 'userId', 'bigint'),
           ('songs', 1, 'ss_num_of_songs', 'num_of_songs', 'int'),
           ('songs', 2, 'ss_duration', 'duration', 'double'),
           ('songs', 3, 'ss_year', 'year', 'int')
), unfit AS (
    SELECT feed, file_path, line_no, arg_min(column_name, column_no) AS column_name
    FROM (SELECT *, trim(json_extract_string(doc, json_key), ' ') AS number
          FROM feed_lines JOIN numeric_columns USING (feed))
    WHERE number != '' AND NOT CASE kind
        WHEN 'int' THEN regexp_full_match(number, '[+-]?[0-9]+') AND try_cast(number AS INTEGER) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(number, '[+-]?[0-9]+') AND try_cast(number AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(number, '[-+.0-9eE]+') AND coalesce(isfinite(try_cast(number AS DOUBLE)), false)
    END
    GROUP BY ALL
)
SELECT *, CASE WHEN is_blank THEN 'blank'
               WHEN doc IS NULL OR column_name IS NOT NULL THEN 'bad'
               ELSE 'good' END AS verdict
FROM feed_lines LEFT JOIN unfit USING (feed, file_path, line_no)
