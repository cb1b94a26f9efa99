WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
g AS (SELECT m.month_num, v.platform, count(*) AS visits, count(DISTINCT v.machine_id) AS devices
      FROM mobile_visits v JOIN months m ON v.time_id = m.time_id GROUP BY m.month_num, v.platform)
SELECT month_num, platform, visits, devices,
       visits / sum(visits) OVER (PARTITION BY month_num) AS visit_share FROM g
