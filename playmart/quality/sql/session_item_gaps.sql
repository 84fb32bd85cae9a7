SELECT se_userid AS user_id, se_sessionid AS session_id, (item + 1)::INTEGER AS first_missing,
       (next_item - 1)::INTEGER AS last_missing, next_item - item - 1 AS missing_count
FROM (
    SELECT *, lead(item) OVER (PARTITION BY se_userid, se_sessionid ORDER BY item) AS next_item
    FROM (SELECT DISTINCT se_userid, se_sessionid, se_iteminsession::BIGINT AS item FROM stage_events)
    WHERE se_userid IS NOT NULL AND se_sessionid IS NOT NULL AND item IS NOT NULL
)
WHERE next_item > item + 1
