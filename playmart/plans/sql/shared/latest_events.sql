-- Each user's latest event, and the number of their events.
SELECT *, count(*) OVER (PARTITION BY se_userid) AS event_count
FROM stage_events
WHERE se_userid IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY se_userid
    ORDER BY se_ts DESC NULLS LAST, se_sessionid DESC NULLS LAST, se_iteminsession DESC NULLS LAST,
             se_firstname DESC NULLS LAST, se_lastname DESC NULLS LAST, se_gender DESC NULLS LAST,
             se_level DESC NULLS LAST
) = 1
