SELECT file_path, line_no, se_iteminsession, se_length, se_registration, se_sessionid, se_status, se_ts, se_userid
FROM delivered_events
