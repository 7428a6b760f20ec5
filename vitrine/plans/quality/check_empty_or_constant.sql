SELECT 'at_least_one' AS check_name, department, classification, count(*) AS row_count
FROM raw_objects GROUP BY department, classification HAVING count(tags) = 0
UNION ALL
SELECT 'not_constant', department, classification, count(*)
FROM raw_objects GROUP BY department, classification HAVING count(DISTINCT country) = 1
