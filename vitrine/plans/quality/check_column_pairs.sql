SELECT 'equal' AS check_name, objectid, objectname AS value_a, title AS value_b
FROM raw_objects WHERE classification = 'Coins' AND objectname <> title
UNION ALL
SELECT 'at_least', objectid, CAST(objectenddate AS VARCHAR), CAST(objectbegindate AS VARCHAR)
FROM raw_objects WHERE objectenddate < objectbegindate
UNION ALL
SELECT 'greater', objectid, CAST(objectenddate AS VARCHAR), CAST(objectbegindate AS VARCHAR)
FROM raw_objects WHERE dynasty <> '' AND objectenddate <= objectbegindate
UNION ALL
SELECT 'allowed_pairs', objectid, CAST(ishighlight AS VARCHAR), CAST(ispublicdomain AS VARCHAR)
FROM raw_objects WHERE ishighlight AND NOT ispublicdomain
