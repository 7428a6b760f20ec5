SELECT 'match' AS check_name, objectid, objecturl AS checked_value
FROM raw_objects WHERE objecturl NOT LIKE 'https://www.collection.example/%'
UNION ALL
SELECT 'not_match', objectid, primaryimage
FROM raw_objects WHERE primaryimage LIKE '% %'
UNION ALL
SELECT 'match_any', objectid, primaryimage
FROM raw_objects WHERE primaryimage <> '' AND primaryimage NOT LIKE 'https://%.jpg'
UNION ALL
SELECT 'match_all', objectid, metadatadate
FROM raw_objects WHERE metadatadate NOT LIKE '202_-%' OR metadatadate NOT LIKE '%Z'
UNION ALL
SELECT 'not_match_any', objectid, title
FROM raw_objects WHERE title LIKE 'The %' AND title LIKE '%Tower%'
UNION ALL
SELECT 'not_match_all', objectid, accessionnumber
FROM raw_objects WHERE accessionnumber LIKE 'L.%' OR accessionnumber LIKE 'Inst%'
