WITH days AS (SELECT DISTINCT time_id FROM day_calendar WHERE time_id IS NOT NULL),
f AS (SELECT 'desktop_visits' AS table_name, time_id FROM desktop_visits
      UNION ALL SELECT 'mobile_visits', time_id FROM mobile_visits
      UNION ALL SELECT 'desktop_day_sessions', time_id FROM desktop_day_sessions
      UNION ALL SELECT 'mobile_day_sessions', time_id FROM mobile_day_sessions)
SELECT table_name, time_id, count(*) AS rows FROM f
WHERE time_id IS NULL OR time_id NOT IN (SELECT time_id FROM days)
GROUP BY 1, 2
