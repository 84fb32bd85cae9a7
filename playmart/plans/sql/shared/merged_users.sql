-- Each user's latest event over staging and the delivery, compared with the staged one.
WITH latest AS (
    SELECT se_userid AS u_user_id, se_firstname AS u_first_name, se_lastname AS u_last_name,
           se_gender AS u_gender, se_level AS u_level
    FROM (SELECT * FROM stage_events UNION ALL BY NAME SELECT * FROM delivered_events)
    WHERE se_userid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY se_userid
        ORDER BY se_ts DESC NULLS LAST, se_sessionid DESC NULLS LAST, se_iteminsession DESC NULLS LAST,
                 se_firstname DESC NULLS LAST, se_lastname DESC NULLS LAST, se_gender DESC NULLS LAST,
                 se_level DESC NULLS LAST
    ) = 1
)
SELECT n.*, CASE WHEN o.u_user_id IS NULL THEN 'inserted'
                 WHEN n IS DISTINCT FROM o THEN 'updated'
                 ELSE 'unchanged' END AS change_type
FROM latest n LEFT JOIN users o ON n.u_user_id = o.u_user_id
