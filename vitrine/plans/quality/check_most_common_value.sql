WITH tested (check_name, checked_value, wanted_rank, expected) AS (
    SELECT 'department_1', department, 1, ['Works on Paper'] FROM raw_objects
    UNION ALL
    SELECT 'department_2', department, 2, ['Works on Paper'] FROM raw_objects
    UNION ALL
    SELECT 'title_3', title, 3, ['Print', 'Bowl'] FROM raw_objects
    UNION ALL
    SELECT 'artist_2', artistdisplayname, 2, [''] FROM raw_objects
)
SELECT check_name, checked_value, count(*) AS value_count
FROM tested
GROUP BY check_name, checked_value, wanted_rank, expected
QUALIFY row_number() OVER (PARTITION BY check_name ORDER BY count(*) DESC, checked_value NULLS LAST) = wanted_rank
    AND NOT list_contains(expected, checked_value)
