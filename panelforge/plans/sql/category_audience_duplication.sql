WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id
         WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL),
cm AS (SELECT DISTINCT m.month_num, c.top_category, v.machine_id
       FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
       JOIN cmap c ON m.month_num = c.month_id AND v.pattern_id = c.pattern_id
       WHERE v.machine_id IS NOT NULL AND c.top_category IS NOT NULL),
pair AS (SELECT a.month_num, a.top_category AS category_a, b.top_category AS category_b, count(*) AS machines_both
         FROM cm a JOIN cm b ON a.month_num = b.month_num AND a.machine_id = b.machine_id
         WHERE a.top_category <> b.top_category GROUP BY 1, 2, 3),
size AS (SELECT month_num, top_category AS category_a, count(*) AS machines_a FROM cm GROUP BY 1, 2)
SELECT pair.month_num, pair.category_a, category_b, machines_a, machines_both, machines_both / machines_a AS share_of_a
FROM pair JOIN size ON pair.month_num = size.month_num AND pair.category_a = size.category_a
