WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
mm AS (SELECT DISTINCT v.machine_id, m.month_num FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
       WHERE v.machine_id IS NOT NULL),
f AS (SELECT machine_id, min(month_num) AS first_month FROM mm GROUP BY 1)
SELECT mm.month_num, count(*) AS active,
       count(*) FILTER (WHERE f.first_month = mm.month_num) AS new,
       count(*) - count(*) FILTER (WHERE f.first_month = mm.month_num) AS returning
FROM mm JOIN f ON mm.machine_id = f.machine_id GROUP BY mm.month_num
