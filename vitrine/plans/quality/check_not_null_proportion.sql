WITH filled AS (
    SELECT
        department,
        count(constituents) / count(*) AS constituents,
        count(measurements) / count(*) AS measurements,
        count(culture) / count(*) AS culture
    FROM raw_objects
    GROUP BY department
)
SELECT 'constituents' AS column_name, department, constituents AS not_null_proportion
FROM filled WHERE constituents < 0.7
UNION ALL
SELECT 'measurements', department, measurements
FROM filled WHERE measurements NOT BETWEEN 0.8 AND 0.9
UNION ALL
SELECT 'culture', department, culture
FROM filled WHERE culture < 0.98
