WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
c AS (SELECT m.month_num, lower(v.domain_name) AS domain, count(*) AS visits
      FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
      WHERE v.domain_name IS NOT NULL GROUP BY m.month_num, lower(v.domain_name)),
r AS (SELECT month_num, domain, visits,
             row_number() OVER (PARTITION BY month_num ORDER BY visits DESC, domain ASC) AS rank FROM c)
SELECT month_num, CAST(rank AS INTEGER) AS rank, domain, visits FROM r WHERE rank <= 10
