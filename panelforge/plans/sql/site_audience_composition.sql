WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
pv AS (SELECT DISTINCT m.month_num, v.pattern_id, v.person_id
       FROM desktop_visits v JOIN months m ON v.time_id = m.time_id WHERE v.person_id IS NOT NULL),
demo AS (SELECT DISTINCT person_id, TRY_CAST(trim(month_id) AS INTEGER) AS month, gender, age
         FROM person_demos WHERE person_id IS NOT NULL AND TRY_CAST(trim(month_id) AS INTEGER) IS NOT NULL)
SELECT pv.month_num, pv.pattern_id, d.gender, d.age, count(DISTINCT pv.person_id) AS persons
FROM pv LEFT JOIN demo d ON pv.person_id = d.person_id AND pv.month_num = d.month
GROUP BY pv.month_num, pv.pattern_id, d.gender, d.age
