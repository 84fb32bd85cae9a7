SELECT se_page, count(*) AS event_count FROM stage_events GROUP BY se_page
