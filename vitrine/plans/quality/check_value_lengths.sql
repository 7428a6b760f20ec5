SELECT 'title' AS check_name, objectid, CAST(length(title) AS INTEGER) AS value_length
FROM raw_objects WHERE length(title) NOT BETWEEN 1 AND 120
UNION ALL
SELECT 'accession_year', objectid, CAST(length(accessionyear) AS INTEGER)
FROM raw_objects WHERE length(accessionyear) NOT IN (0, 4)
UNION ALL
SELECT 'object_name', objectid, CAST(length(objectname) AS INTEGER)
FROM raw_objects WHERE length(objectname) NOT BETWEEN 4 AND 10
