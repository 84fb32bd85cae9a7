SELECT grouping(gender, play_level, song_decade)::INTEGER AS rolled_up, gender, play_level, song_decade,
       count(*) AS play_count, count(DISTINCT se_userid) AS listeners
FROM (SELECT se_userid, u_gender AS gender, se_level AS play_level,
             if(s_year > 0, s_year // 10 * 10, NULL) AS song_decade
      FROM plays JOIN users ON se_userid = u_user_id JOIN songs ON ss_song_id = s_song_id)
GROUP BY CUBE (gender, play_level, song_decade)
HAVING count(*) > 0
