WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
v AS (SELECT time_id, machine_id, domain_name, url_refer_domain FROM desktop_visits
      UNION ALL SELECT time_id, machine_id, domain_name, url_refer_domain FROM mobile_visits)
SELECT m.month_num, lower(v.url_refer_domain) AS from_domain, lower(v.domain_name) AS to_domain,
       count(*) AS visits, count(DISTINCT v.machine_id) AS machines
FROM v JOIN months m ON v.time_id = m.time_id
WHERE v.domain_name IS NOT NULL AND v.url_refer_domain IS NOT NULL
GROUP BY 1, 2, 3
