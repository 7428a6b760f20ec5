WITH pairs AS (
    SELECT accessionnumber, culture, count(*) AS n_records FROM raw_objects GROUP BY ALL HAVING count(*) > 1
)
SELECT 'combination' AS check_name, * FROM pairs
UNION ALL
SELECT 'all_values_are_missing', * FROM pairs WHERE accessionnumber IS NOT NULL OR culture IS NOT NULL
UNION ALL
SELECT 'any_value_is_missing', * FROM pairs WHERE accessionnumber IS NOT NULL AND culture IS NOT NULL
UNION ALL
SELECT 'single', accessionnumber, NULL, count(*)
FROM raw_objects GROUP BY accessionnumber HAVING count(accessionnumber) > 1
