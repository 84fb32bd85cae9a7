SELECT DISTINCT start_time AS t_start_time, hour(start_time)::INTEGER AS t_hour,
       day(start_time)::INTEGER AS t_day, week(start_time)::INTEGER AS t_week,
       month(start_time)::INTEGER AS t_month, year(start_time)::INTEGER AS t_year,
       dayofweek(start_time)::INTEGER AS t_weekday
FROM plays
