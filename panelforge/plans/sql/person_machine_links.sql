WITH p AS (SELECT DISTINCT person_id, machine_id, TRY_CAST(trim(month_id) AS INTEGER) AS month_id
           FROM person_demos
           WHERE person_id IS NOT NULL AND machine_id IS NOT NULL AND TRY_CAST(trim(month_id) AS INTEGER) IS NOT NULL)
SELECT person_id, month_id, count(*) AS machines, list_sort(list(machine_id)) AS machine_ids
FROM p GROUP BY 1, 2 HAVING count(*) >= 2
