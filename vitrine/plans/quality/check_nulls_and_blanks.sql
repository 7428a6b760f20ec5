SELECT 'id_not_null' AS check_name, objectid, accessionnumber
FROM raw_objects WHERE objectid IS NULL
UNION ALL
SELECT 'culture_not_null', objectid, accessionnumber
FROM raw_objects WHERE culture IS NULL
UNION ALL
SELECT 'constituents_null', objectid, accessionnumber
FROM raw_objects WHERE artistdisplayname = '' AND constituents IS NOT NULL
UNION ALL
SELECT 'title_not_empty', objectid, accessionnumber
FROM raw_objects WHERE title = ''
UNION ALL
SELECT 'title_not_blank', objectid, accessionnumber
FROM raw_objects WHERE replace(title, ' ', '') = ''
