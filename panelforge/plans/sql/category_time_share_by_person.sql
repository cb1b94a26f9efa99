WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id
         WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL),
s AS (SELECT DISTINCT * FROM desktop_day_sessions),
g AS (SELECT s.person_id, m.month_num, c.top_category, CAST(sum(s.duration) AS DECIMAL(20,0)) AS seconds
      FROM s JOIN months m ON s.time_id = m.time_id
      LEFT JOIN cmap c ON m.month_num = c.month_id AND s.pattern_id = c.pattern_id
      WHERE s.person_id IS NOT NULL AND s.duration IS NOT NULL GROUP BY 1, 2, 3)
SELECT person_id, month_num, top_category, seconds,
       CASE WHEN sum(seconds) OVER (PARTITION BY person_id, month_num) <> 0
            THEN CAST(seconds AS DOUBLE) / CAST(sum(seconds) OVER (PARTITION BY person_id, month_num) AS DOUBLE) END AS share
FROM g
