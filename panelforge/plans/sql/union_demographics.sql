WITH demographics AS (
  SELECT person_id, machine_id, gender, age, children_present, hh_income, hh_size, ethnicity_id, race_id,
         computer_location, country, region, CAST(time_zone_bias AS VARCHAR) AS time_zone_bias,
         TRY_CAST(trim(month_id) AS INTEGER) AS month_id, 'person_demos' AS original_table
  FROM person_demos
  UNION ALL
  SELECT NULL, machine_id, NULL, age, children_present, hh_income, hh_size, NULL, NULL,
         computer_location, country, region, time_zone_bias,
         TRY_CAST(trim(month_id) AS INTEGER), 'machine_demos'
  FROM machine_demos)
SELECT * FROM demographics
