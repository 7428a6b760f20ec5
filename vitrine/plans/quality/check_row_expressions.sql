SELECT 'public_has_image' AS check_name, objectid, accessionnumber
FROM raw_objects WHERE ispublicdomain AND primaryimage = ''
UNION ALL
SELECT 'public_has_no_rights', objectid, accessionnumber
FROM raw_objects WHERE ispublicdomain AND rightsandreproduction <> ''
UNION ALL
SELECT 'short_span', objectid, accessionnumber
FROM raw_objects WHERE CAST(objectenddate AS HUGEINT) - objectbegindate >= 500
UNION ALL
SELECT 'url_ends_with_id', objectid, accessionnumber
FROM raw_objects WHERE NOT ends_with(objecturl, '/' || objectid)
