WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id
         WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL),
reached AS (
  SELECT m.month_num, pattern_id, person_id, 1 AS desktop, 0 AS mobile FROM desktop_visits JOIN months m USING (time_id)
  UNION ALL SELECT m.month_num, v.pattern_id, d.person_id, 0, 1 FROM mobile_visits v JOIN months m USING (time_id)
  JOIN device_persons d ON d.device_id = v.machine_id AND d.month_id = m.month_num),
placed AS (SELECT r.*, c.top_category FROM reached r LEFT JOIN cmap c ON r.month_num = c.month_id AND r.pattern_id = c.pattern_id
           WHERE r.month_num IS NOT NULL AND r.person_id IS NOT NULL),
persons AS (SELECT month_num, GROUPING(top_category) AS every, top_category, person_id, max(desktop) AS desktop, max(mobile) AS mobile
            FROM placed GROUP BY GROUPING SETS ((month_num, person_id), (month_num, top_category, person_id)))
SELECT month_num, CASE every WHEN 1 THEN 'all' ELSE 'category' END AS scope, top_category, sum(desktop) AS desktop_persons,
       sum(mobile) AS mobile_persons, sum(desktop * mobile) AS both_persons, count(*) AS total_persons
FROM persons GROUP BY month_num, every, top_category
