SELECT grain, left(strftime(start_time, '%Y-%m-%d %H'), width) AS period_label, count(*) AS play_count,
       count(DISTINCT se_userid) AS listeners, count(DISTINCT ss_song_id) AS song_count
FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS grain, unnest([13, 10, 7, 4]) AS width FROM plays)
GROUP BY ALL
UNION ALL
SELECT 'total', 'total', count(*), count(DISTINCT se_userid), count(DISTINCT ss_song_id) FROM plays
