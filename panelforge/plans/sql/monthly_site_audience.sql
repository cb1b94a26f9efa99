WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id)
SELECT m.month_num, v.pattern_id, count(*) AS visits,
       count(DISTINCT v.machine_id) AS machines, count(DISTINCT v.person_id) AS persons
FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
GROUP BY m.month_num, v.pattern_id
