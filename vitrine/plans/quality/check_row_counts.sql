SELECT 'between' AS check_name, object_id, count(*) AS row_count
FROM gallery_placements GROUP BY object_id HAVING count(*) NOT BETWEEN 2 AND 8
UNION ALL
SELECT 'equal', object_id, count(*)
FROM gallery_placements WHERE valid_to IS NULL GROUP BY object_id HAVING count(*) <> 1
UNION ALL
SELECT 'whole_table', NULL, count(*)
FROM gallery_placements HAVING count(*) = 0 OR count(*) >= 100000
