WITH cal AS (SELECT time_id, count(*) AS c FROM day_calendar GROUP BY time_id, week_num, month_num, calendar_day),
cal_k AS (SELECT 'day_calendar' AS table_name, coalesce(CAST(time_id AS VARCHAR), '') AS key_text,
                 sum(c) AS rows, count(*) AS variants FROM cal GROUP BY time_id HAVING sum(c) > 1),
br AS (SELECT browser_type, count(*) AS c FROM browser_lookup GROUP BY browser_type, browser_name, browser_name_detail),
br_k AS (SELECT 'browser_lookup', coalesce(browser_type, ''), sum(c), count(*) FROM br
         GROUP BY browser_type HAVING sum(c) > 1),
os AS (SELECT month_id, machine_id, count(*) AS c FROM machine_os GROUP BY month_id, machine_id, os_version_name),
os_k AS (SELECT 'machine_os', coalesce(CAST(month_id AS VARCHAR), '') || '|' || coalesce(CAST(machine_id AS VARCHAR), ''),
                sum(c), count(*) FROM os GROUP BY month_id, machine_id HAVING sum(c) > 1),
md AS (SELECT month_id, machine_id, count(*) AS c FROM mobile_demos
       GROUP BY month_id, machine_id, platform, age, gender, hh_income, hh_size, children_present, region, ethnicity_id, race_id),
md_k AS (SELECT 'mobile_demos', coalesce(CAST(month_id AS VARCHAR), '') || '|' || coalesce(CAST(machine_id AS VARCHAR), ''),
                sum(c), count(*) FROM md GROUP BY month_id, machine_id HAVING sum(c) > 1)
SELECT table_name, key_text, CAST(rows AS BIGINT) AS rows, variants FROM cal_k
UNION ALL SELECT * FROM br_k UNION ALL SELECT * FROM os_k UNION ALL SELECT * FROM md_k
