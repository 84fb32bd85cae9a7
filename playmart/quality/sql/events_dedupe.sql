SELECT * EXCLUDE (staged), count(*) FILTER (staged) AS staged_copies,
       count(*) FILTER (NOT staged) AS delivered_copies
FROM (SELECT *, true AS staged FROM stage_events
      UNION ALL SELECT * EXCLUDE (file_path, line_no, arrived_at), false FROM delivered_events)
GROUP BY ALL
