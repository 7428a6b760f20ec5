SELECT 'match' AS check_name, objectid, accessionnumber AS checked_value
FROM raw_objects WHERE regexp_full_match(accessionnumber, '[0-9]{4}\.[0-9]+\.[0-9]+') IS NOT TRUE
UNION ALL
SELECT 'not_match', objectid, medium
FROM raw_objects WHERE regexp_matches(translate(medium, 'SILVERGOD', 'silvergod'), 'silver|gold')
UNION ALL
SELECT 'match_any', objectid, accessionyear
FROM raw_objects WHERE regexp_full_match(accessionyear, '((18|19|20)[0-9]{2})?') IS NOT TRUE
UNION ALL
SELECT 'match_all', objectid, objecturl
FROM raw_objects WHERE (starts_with(objecturl, 'https://') AND regexp_matches(objecturl, '/[0-9]+$')) IS NOT TRUE
UNION ALL
SELECT 'not_match_any', objectid, title
FROM raw_objects WHERE regexp_matches(title, '[0-9]') AND contains(title, 'Winter')
UNION ALL
SELECT 'not_match_all', objectid, department
FROM raw_objects WHERE ends_with(department, ' ') OR regexp_full_match(department, '[A-Z ]+')
