WITH measured AS (
    SELECT
        department,
        count(DISTINCT repository) AS repositories,
        count(DISTINCT country) AS countries,
        count(DISTINCT classification) AS classifications,
        count(DISTINCT artistdisplayname) AS artists,
        count(DISTINCT accessionnumber) / nullif(count(accessionnumber), 0) AS unique_share
    FROM raw_objects
    GROUP BY department
)
SELECT 'equal' AS check_name, department, repositories AS observed
FROM measured WHERE repositories <> 1
UNION ALL
SELECT 'greater_than', department, countries
FROM measured WHERE countries <= 10
UNION ALL
SELECT 'less_than', department, classifications
FROM measured WHERE classifications >= 12
UNION ALL
SELECT 'between', department, artists
FROM measured WHERE artists NOT BETWEEN 20 AND 500
UNION ALL
SELECT 'proportion', department, unique_share
FROM measured WHERE unique_share < 0.97
