WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
v AS (SELECT time_id, domain_name, http_rc FROM desktop_visits
      UNION ALL SELECT time_id, domain_name, http_rc FROM mobile_visits)
SELECT m.month_num, lower(v.domain_name) AS domain, count(*) AS visits,
       count(*) FILTER (WHERE v.http_rc >= 400) AS errors,
       count(*) FILTER (WHERE v.http_rc >= 400) / count(*) AS error_rate
FROM v JOIN months m ON v.time_id = m.time_id WHERE v.http_rc IS NOT NULL
GROUP BY 1, 2
