WITH t AS (
  SELECT 'desktop_visits' AS table_name, c FROM (SELECT count(*) AS c FROM desktop_visits
    GROUP BY machine_id, url_idc, person_id, ss2k, time_id, domain_name, url_host, url_dir, url_page, url_refer_domain, url_refer_host, url_refer_dir, url_refer_page, mimetype, http_rc, keywords, html_title, pattern_id)
  UNION ALL SELECT 'mobile_visits' AS table_name, c FROM (SELECT count(*) AS c FROM mobile_visits
    GROUP BY machine_id, url_idc, ss2k, time_id, domain_name, url_host, url_dir, url_page, url_refer_domain, url_refer_host, url_refer_dir, url_refer_page, browser_type, http_rc, pattern_id, platform, access_method)
  UNION ALL SELECT 'desktop_day_sessions' AS table_name, c FROM (SELECT count(*) AS c FROM desktop_day_sessions
    GROUP BY machine_id, person_id, session_id, time_id, first_ss2k, pages, duration, pattern_id, ref_pattern_id, _c10)
  UNION ALL SELECT 'mobile_day_sessions' AS table_name, c FROM (SELECT count(*) AS c FROM mobile_day_sessions
    GROUP BY month_id, session_id, device_id, platform, access_method_name, time_id, calendar_day, event_time, ss2k, pages, duration, pattern_id)
  UNION ALL SELECT 'day_calendar' AS table_name, c FROM (SELECT count(*) AS c FROM day_calendar
    GROUP BY time_id, week_num, month_num, calendar_day)
  UNION ALL SELECT 'site_hierarchy' AS table_name, c FROM (SELECT count(*) AS c FROM site_hierarchy
    GROUP BY month_id, pattern_id, web_id, web_name, level_name, level_id, parent_id, subcategory, category, Magazine, Streaming_Video, Blog, Streaming_Audio, Cable_Broadcast_TV, Radio, Newspaper)
  UNION ALL SELECT 'browser_lookup' AS table_name, c FROM (SELECT count(*) AS c FROM browser_lookup
    GROUP BY browser_type, browser_name, browser_name_detail)
  UNION ALL SELECT 'machine_os' AS table_name, c FROM (SELECT count(*) AS c FROM machine_os
    GROUP BY month_id, machine_id, os_version_name)
  UNION ALL SELECT 'person_demos' AS table_name, c FROM (SELECT count(*) AS c FROM person_demos
    GROUP BY person_id, machine_id, gender, age, children_present, hh_income, hh_size, ethnicity_id, race_id, computer_location, country, region, time_zone_bias, month_id)
  UNION ALL SELECT 'machine_demos' AS table_name, c FROM (SELECT count(*) AS c FROM machine_demos
    GROUP BY machine_id, country, region, time_zone_bias, computer_location, age, hh_income, children_present, hh_size, month_id)
  UNION ALL SELECT 'mobile_demos' AS table_name, c FROM (SELECT count(*) AS c FROM mobile_demos
    GROUP BY month_id, platform, machine_id, age, gender, hh_income, hh_size, children_present, region, ethnicity_id, race_id))
SELECT table_name, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated, max(c) AS max_copies
FROM t GROUP BY table_name
