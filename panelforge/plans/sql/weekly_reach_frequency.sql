WITH weeks AS (SELECT time_id, min(week_num) AS week_num, min(month_num) AS month_num
  FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id
         WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL)
SELECT w.week_num, c.top_category, count(DISTINCT v.machine_id) AS machines, count(*) AS visits,
       CASE WHEN count(DISTINCT v.machine_id) <> 0 THEN count(*) / count(DISTINCT v.machine_id) END AS frequency
FROM desktop_visits v JOIN weeks w ON v.time_id = w.time_id
LEFT JOIN cmap c ON w.month_num = c.month_id AND v.pattern_id = c.pattern_id
GROUP BY w.week_num, c.top_category
