WITH d AS (SELECT time_id, count(DISTINCT machine_id) AS n FROM desktop_visits WHERE time_id IS NOT NULL GROUP BY 1),
m AS (SELECT time_id, count(DISTINCT machine_id) AS n FROM mobile_visits WHERE time_id IS NOT NULL GROUP BY 1)
SELECT coalesce(d.time_id, m.time_id) AS time_id, coalesce(d.n, 0) AS desktop_machines,
       coalesce(m.n, 0) AS mobile_devices
FROM d FULL OUTER JOIN m ON d.time_id = m.time_id
