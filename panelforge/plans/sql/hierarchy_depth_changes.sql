WITH pm AS (SELECT pattern_id, month_id, max(level_id) AS depth,
                   min(CASE WHEN level_id = 1 THEN category END) AS top
            FROM site_hierarchy GROUP BY 1, 2),
g AS (SELECT pattern_id, count(DISTINCT month_id) AS months, min(depth) AS min_depth, max(depth) AS max_depth,
             list_sort(list_distinct(list(top) FILTER (WHERE top IS NOT NULL))) AS top_categories,
             count(DISTINCT depth) + max(CASE WHEN depth IS NULL THEN 1 ELSE 0 END) AS nd,
             count(DISTINCT top) + max(CASE WHEN top IS NULL THEN 1 ELSE 0 END) AS nt
      FROM pm GROUP BY 1)
SELECT pattern_id, months, min_depth, max_depth, coalesce(top_categories, []) AS top_categories
FROM g WHERE nd > 1 OR nt > 1
