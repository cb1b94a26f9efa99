WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
newest AS (SELECT max(month_id) AS month_id FROM site_hierarchy),
old_top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy WHERE month_id IS DISTINCT FROM (SELECT month_id FROM newest)) WHERE rn = 1),
old_map AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
  JOIN old_top t ON h.pattern_id = t.pattern_id WHERE h.month_id IS NOT NULL),
new_top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
new_map AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
  JOIN new_top t ON h.pattern_id = t.pattern_id WHERE h.month_id IS NOT NULL),
visits AS (
  SELECT m.month_num, v.pattern_id FROM (SELECT time_id, pattern_id FROM desktop_visits UNION ALL SELECT time_id, pattern_id FROM mobile_visits) v
  JOIN months m USING (time_id) WHERE m.month_num < (SELECT month_id FROM newest))
SELECT v.month_num, o.top_category AS old_category, n.top_category AS new_category, count(*) AS visits, count(DISTINCT v.pattern_id) AS patterns
FROM visits v LEFT JOIN old_map o ON o.month_id = v.month_num AND o.pattern_id = v.pattern_id
LEFT JOIN new_map n ON n.month_id = v.month_num AND n.pattern_id = v.pattern_id
GROUP BY 1, 2, 3
