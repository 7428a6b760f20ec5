WITH a AS (
    SELECT objectid, accessionnumber, department, title, objectenddate, classification FROM raw_objects
), b AS (
    SELECT objectid, accessionnumber, department, title, objectenddate, classification FROM prod_objects
)
SELECT 'a_minus_b' AS which_diff, * FROM (FROM a EXCEPT FROM b)
UNION ALL
SELECT 'b_minus_a', * FROM (FROM b EXCEPT FROM a)
