WITH months AS (SELECT time_id, min(month_num) AS month_num FROM day_calendar WHERE time_id IS NOT NULL GROUP BY time_id),
dm AS (SELECT DISTINCT m.month_num, lower(v.domain_name) AS domain, v.machine_id
       FROM desktop_visits v JOIN months m ON v.time_id = m.time_id
       WHERE v.domain_name IS NOT NULL AND v.machine_id IS NOT NULL),
n AS (SELECT month_num, domain, count(*) AS n FROM dm GROUP BY 1, 2),
p AS (SELECT a.month_num, a.domain AS domain_a, b.domain AS domain_b, count(*) AS machines
      FROM dm a JOIN dm b ON a.month_num = b.month_num AND a.machine_id = b.machine_id AND a.domain < b.domain
      GROUP BY 1, 2, 3 HAVING count(*) >= 2)
SELECT p.month_num, p.domain_a, p.domain_b, p.machines, p.machines / (na.n + nb.n - p.machines) AS jaccard
FROM p JOIN n na ON na.month_num = p.month_num AND na.domain = p.domain_a
JOIN n nb ON nb.month_num = p.month_num AND nb.domain = p.domain_b
