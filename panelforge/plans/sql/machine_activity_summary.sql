WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id)
SELECT v.machine_id, m.month_num, count(DISTINCT v.time_id) AS active_days, count(*) AS visits,
       count(DISTINCT lower(v.domain_name)) AS domains, min(v.ss2k) AS first_ss2k, max(v.ss2k) AS last_ss2k
FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
WHERE v.machine_id IS NOT NULL GROUP BY v.machine_id, m.month_num
