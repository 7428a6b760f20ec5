SELECT
    'raw_objects' AS source_relation, objectid, accessionyear, department, title,
    CAST(objectbegindate AS VARCHAR) AS objectbegindate, gallerynumber, CAST(NULL AS BOOLEAN) AS isonview
FROM raw_objects
WHERE objectid IS NOT NULL
UNION ALL
SELECT
    'prod_objects', objectid, CAST(accessionyear AS VARCHAR), department, title,
    CAST(objectbegindate AS VARCHAR), NULL, isonview
FROM prod_objects
WHERE objectid IS NOT NULL
