WITH measured AS (
    SELECT department, quantile_cont(CAST(objectbegindate AS DOUBLE), [0.25, 0.5, 0.75]) AS quartiles
    FROM raw_objects
    GROUP BY department
)
SELECT 'median' AS check_name, department, quartiles[2] AS observed
FROM measured WHERE quartiles[2] NOT BETWEEN 1500 AND 1820
UNION ALL
SELECT 'q25', department, quartiles[1]
FROM measured WHERE quartiles[1] < 1700
UNION ALL
SELECT 'q75', department, quartiles[3]
FROM measured WHERE quartiles[3] > 1900
