WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
names AS (SELECT DISTINCT browser_type, browser_name FROM browser_lookup WHERE browser_type IS NOT NULL)
SELECT m.month_num, n.browser_name, count(*) AS visits, count(DISTINCT v.machine_id) AS devices
FROM mobile_visits v JOIN months m ON v.time_id = m.time_id
LEFT JOIN names n ON v.browser_type = n.browser_type
GROUP BY m.month_num, n.browser_name
