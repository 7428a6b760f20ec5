WITH found AS (
    SELECT DISTINCT artistrole AS role FROM raw_objects
), expected (role) AS (
    VALUES ('Artist'), ('Maker'), ('Publisher'), ('Designer'), ('Printer'), ('Engraver')
)
SELECT unnest(['in_set', 'equals_set']) AS check_name, role AS checked_value, true AS in_data
FROM (FROM found EXCEPT FROM expected)
UNION ALL
SELECT unnest(['contains_set', 'equals_set']), role, false
FROM (FROM expected EXCEPT FROM found)
UNION ALL
SELECT 'not_accepted', role, true
FROM found WHERE role IN ('', 'Sitter', 'Unknown')
