SELECT se_userid AS u_user_id, se_ts, se_sessionid, se_iteminsession, se_firstname AS u_first_name,
       se_lastname AS u_last_name, se_gender AS u_gender, se_level AS u_level, event_count
FROM latest_events
