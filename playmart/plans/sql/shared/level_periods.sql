-- Each user's periods of one subscription level.
WITH levels AS (
    SELECT se_userid, se_ts, se_level
    FROM stage_events
    WHERE se_userid IS NOT NULL AND se_ts IS NOT NULL AND se_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY se_userid, se_ts
        ORDER BY se_sessionid DESC NULLS LAST, se_iteminsession DESC NULLS LAST, se_level DESC
    ) = 1
), changes AS (
    SELECT * FROM levels
    QUALIFY se_level IS DISTINCT FROM lag(se_level) OVER (PARTITION BY se_userid ORDER BY se_ts)
)
SELECT se_userid AS user_id, (row_number() OVER own)::INTEGER AS period_no, se_level AS user_level,
       epoch_ms(se_ts) AS valid_from, epoch_ms(lead(se_ts) OVER own) AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW own AS (PARTITION BY se_userid ORDER BY se_ts)
