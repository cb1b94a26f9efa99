WITH s AS (SELECT machine_id, time_id, CAST(sum(pages) AS DECIMAL(20,0)) AS session_pages
           FROM (SELECT DISTINCT * FROM desktop_day_sessions)
           WHERE machine_id IS NOT NULL AND time_id IS NOT NULL GROUP BY 1, 2),
v AS (SELECT machine_id, time_id, count(*) AS visits FROM desktop_visits
      WHERE machine_id IS NOT NULL AND time_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(s.machine_id, v.machine_id) AS machine_id, coalesce(s.time_id, v.time_id) AS time_id,
       s.session_pages, coalesce(v.visits, 0) AS visits,
       CAST(coalesce(v.visits, 0) - s.session_pages AS DECIMAL(21,0)) AS difference
FROM s FULL OUTER JOIN v ON s.machine_id = v.machine_id AND s.time_id = v.time_id
