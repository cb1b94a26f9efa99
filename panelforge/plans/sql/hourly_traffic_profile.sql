WITH v AS (SELECT 'Desktop' AS platform, ss2k FROM desktop_visits
           UNION ALL SELECT platform, ss2k FROM mobile_visits),
g AS (SELECT platform, CAST(((ss2k % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour, count(*) AS visits
      FROM v WHERE ss2k IS NOT NULL GROUP BY 1, 2)
SELECT platform, hour, visits, visits / sum(visits) OVER (PARTITION BY platform) AS share FROM g
