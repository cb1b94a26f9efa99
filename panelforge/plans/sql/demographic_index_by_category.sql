WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
top AS (
  SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) AS rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id
         WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL),
pc AS (SELECT DISTINCT v.person_id, m.month_num, c.top_category
       FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
       LEFT JOIN cmap c ON m.month_num = c.month_id AND v.pattern_id = c.pattern_id
       WHERE v.person_id IS NOT NULL),
band AS (SELECT person_id, TRY_CAST(trim(month_id) AS INTEGER) AS month, min(age) AS age FROM person_demos
         WHERE person_id IS NOT NULL AND TRY_CAST(trim(month_id) AS INTEGER) IS NOT NULL GROUP BY 1, 2),
pcb AS (SELECT pc.person_id, pc.month_num, pc.top_category, b.age FROM pc
        JOIN band b ON pc.person_id = b.person_id AND pc.month_num = b.month WHERE b.age IS NOT NULL),
cell AS (SELECT month_num, top_category, age, count(*) AS persons FROM pcb GROUP BY 1, 2, 3),
cat AS (SELECT month_num, top_category, count(*) AS n FROM pcb GROUP BY 1, 2),
act AS (SELECT DISTINCT person_id, month_num, age FROM pcb),
bt AS (SELECT month_num, age, count(*) AS n FROM act GROUP BY 1, 2),
alltot AS (SELECT month_num, count(*) AS n FROM act GROUP BY 1)
SELECT cell.month_num, cell.top_category, cell.age, cell.persons,
       100.0 * (cell.persons / cat.n) / (bt.n / alltot.n) AS index
FROM cell JOIN cat ON cell.month_num = cat.month_num AND cell.top_category IS NOT DISTINCT FROM cat.top_category
JOIN bt ON cell.month_num = bt.month_num AND cell.age = bt.age
JOIN alltot ON cell.month_num = alltot.month_num
