SELECT doc ->> 'artist' AS se_artist, doc ->> 'auth' AS se_auth, doc ->> 'firstName' AS se_firstname,
       doc ->> 'gender' AS se_gender, try_cast(doc ->> 'itemInSession' AS INTEGER) AS se_iteminsession,
       doc ->> 'lastName' AS se_lastname, try_cast(doc ->> 'length' AS DOUBLE) AS se_length,
       doc ->> 'level' AS se_level, doc ->> 'location' AS se_location, doc ->> 'method' AS se_method,
       doc ->> 'page' AS se_page, try_cast(doc ->> 'registration' AS DOUBLE) AS se_registration,
       try_cast(doc ->> 'sessionId' AS BIGINT) AS se_sessionid, doc ->> 'song' AS se_song,
       try_cast(doc ->> 'status' AS INTEGER) AS se_status, try_cast(doc ->> 'ts' AS BIGINT) AS se_ts,
       doc ->> 'userAgent' AS se_useragent, try_cast(doc ->> 'userId' AS BIGINT) AS se_userid,
       file_path, line_no, arrived_at
FROM line_verdicts
WHERE feed = 'events' AND verdict = 'good'
