WITH o AS (SELECT DISTINCT month_id, os_version_name, machine_id FROM machine_os),
g AS (SELECT month_id, os_version_name, count(DISTINCT machine_id) AS machines FROM o
      GROUP BY month_id, os_version_name),
t AS (SELECT month_id, count(DISTINCT machine_id) AS total FROM o GROUP BY month_id)
SELECT g.month_id, g.os_version_name, g.machines,
       CASE WHEN t.total <> 0 THEN g.machines / t.total END AS share
FROM g LEFT JOIN t ON g.month_id IS NOT DISTINCT FROM t.month_id
