SELECT start_time::DATE AS play_date, count(*) AS play_count, count(DISTINCT se_userid) AS listeners,
       count(*) FILTER (is_new) AS added_plays,
       CASE WHEN bool_and(is_new) THEN 'created' WHEN bool_or(is_new) THEN 'rewritten' ELSE 'kept' END
           AS refresh_type
FROM (SELECT start_time, se_userid, false AS is_new FROM plays
      UNION ALL SELECT start_time, se_userid, true FROM new_plays)
GROUP BY play_date
