WITH cells AS (
    SELECT 'stage_events' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stage_events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stage_songs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stage_songs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT 'stage_events' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
    FROM (DESCRIBE stage_events)
    UNION ALL
    SELECT 'stage_songs', column_name, column_type = 'VARCHAR' FROM (DESCRIBE stage_songs)
), frequencies AS (
    SELECT d.table_name, d.column_name, is_text, if(NOT is_text AND cell = '-0.0', '0.0', cell) AS content,
           count(c.column_name) AS n
    FROM declared d LEFT JOIN cells c ON d.table_name = c.table_name AND d.column_name = c.column_name
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(if(content IS NULL, n, 0))::BIGINT AS null_count, count(content) AS distinct_count,
       max(if(content IS NULL, 0, n)) AS top_count,
       if(is_text, sum(if(content = '', n, 0)), NULL)::BIGINT AS empty_count,
       if(is_text, max(length(content)), NULL)::INTEGER AS max_length
FROM frequencies
GROUP BY table_name, column_name, is_text
