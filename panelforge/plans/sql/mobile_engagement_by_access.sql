WITH s AS (SELECT DISTINCT * FROM mobile_day_sessions)
SELECT month_id, platform, access_method_name, count(*) AS sessions,
       count(DISTINCT device_id) AS devices,
       CAST(sum(pages) AS DECIMAL(20,0)) AS pages, CAST(sum(duration) AS DECIMAL(20,0)) AS duration
FROM s GROUP BY month_id, platform, access_method_name
