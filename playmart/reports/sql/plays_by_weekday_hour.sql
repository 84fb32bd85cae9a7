SELECT (slot // 24)::INTEGER AS t_weekday, (slot % 24)::INTEGER AS t_hour,
       count(*) FILTER (se_level = 'free') AS free_plays, count(*) FILTER (se_level = 'paid') AS paid_plays,
       count(se_ts) - free_plays - paid_plays AS other_plays, count(DISTINCT se_userid) AS listeners
FROM range(168) AS slots(slot) LEFT JOIN plays ON slot = dayofweek(start_time) * 24 + hour(start_time)
GROUP BY slot
