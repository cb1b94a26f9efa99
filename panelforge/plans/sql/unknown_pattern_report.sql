WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
known AS (SELECT DISTINCT month_id, pattern_id FROM site_hierarchy WHERE month_id IS NOT NULL AND pattern_id IS NOT NULL),
v AS (SELECT 'desktop' AS source, time_id, pattern_id, machine_id FROM desktop_visits
      UNION ALL SELECT 'mobile', time_id, pattern_id, machine_id FROM mobile_visits)
SELECT v.source, m.month_num, v.pattern_id, count(*) AS visits, count(DISTINCT v.machine_id) AS machines
FROM v JOIN months m ON v.time_id = m.time_id
WHERE v.pattern_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM known k WHERE k.month_id = m.month_num AND k.pattern_id = v.pattern_id)
GROUP BY 1, 2, 3
