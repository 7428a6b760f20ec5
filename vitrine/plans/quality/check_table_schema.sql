WITH production AS (
    SELECT upper(column_name) AS name, cid + 1 AS place, type
    FROM pragma_table_info('prod_objects') AS layout (cid, column_name)
), loaded AS (
    SELECT upper(column_name) AS name, cid + 1 AS place
    FROM pragma_table_info('raw_objects') AS layout (cid, column_name)
), together AS (
    SELECT name, place FROM production UNION ALL FROM loaded
)
SELECT 'exists' AS check_name, wanted AS column_name
FROM (VALUES ('OBJECTID', 1), ('TITLE', 2), ('CURATOR', NULL)) AS expected (wanted, wanted_place)
ANTI JOIN production ON name = wanted AND place = coalesce(wanted_place, place)
UNION ALL
SELECT 'count_equal', NULL FROM production HAVING count(*) <> 15
UNION ALL
SELECT 'count_between', NULL FROM production HAVING count(*) NOT BETWEEN 20 AND 60
UNION ALL
SELECT 'count_equal_other', NULL FROM production HAVING count(*) <> (SELECT count(*) FROM loaded)
UNION ALL
SELECT 'contains', name
FROM (VALUES ('OBJECTID'), ('TAGS'), ('CONSTITUENTS')) AS needed (name) ANTI JOIN production USING (name)
UNION ALL
SELECT 'not_contains', name FROM production WHERE name IN ('ISONVIEW', 'PASSWORD')
UNION ALL
SELECT 'match_set', name FROM together GROUP BY name HAVING count(*) = 1
UNION ALL
SELECT 'match_order', name FROM together GROUP BY name HAVING count(*) = 1 OR min(place) <> max(place)
UNION ALL
SELECT 'of_type', name FROM production WHERE name = 'ACCESSIONYEAR' AND type <> 'VARCHAR'
UNION ALL
SELECT 'in_type_list', name
FROM production WHERE name IN ('OBJECTID', 'ISHIGHLIGHT') AND type NOT IN ('INTEGER', 'BIGINT')
