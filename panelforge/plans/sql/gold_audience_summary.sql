WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id
         WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL),
facts AS (
  SELECT m.month_num, 'Desktop' AS platform, pattern_id, 'd' || machine_id AS device, 1 AS visit, 0 AS session, NULL AS pages, NULL AS duration
  FROM desktop_visits JOIN months m USING (time_id)
  UNION ALL SELECT m.month_num, platform, pattern_id, 'm' || machine_id, 1, 0, NULL, NULL FROM mobile_visits JOIN months m USING (time_id)
  UNION ALL SELECT m.month_num, 'Desktop', pattern_id, NULL, 0, 1, pages, duration
  FROM (SELECT DISTINCT * FROM desktop_day_sessions) JOIN months m USING (time_id)
  UNION ALL SELECT month_id, platform, pattern_id, NULL, 0, 1, pages, duration FROM (SELECT DISTINCT * FROM mobile_day_sessions)),
placed AS (SELECT f.*, c.top_category FROM facts f LEFT JOIN cmap c ON f.month_num = c.month_id AND f.pattern_id = c.pattern_id
           WHERE f.month_num IS NOT NULL)
SELECT month_num, CASE GROUPING(platform, top_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'platform' WHEN 2 THEN 'category' ELSE 'month' END AS level,
       platform, top_category, count(DISTINCT device) AS devices, sum(visit) AS visits, sum(session) AS sessions,
       coalesce(sum(pages), 0) AS pages, coalesce(sum(duration), 0) / 60.0 AS minutes
FROM placed
GROUP BY GROUPING SETS ((month_num), (month_num, platform), (month_num, top_category), (month_num, platform, top_category))
