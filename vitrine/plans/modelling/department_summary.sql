WITH objects AS (
    SELECT * FROM raw_objects WHERE objectid IS NOT NULL
), people AS (
    SELECT department, unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM objects
), elements AS (
    SELECT department, unnest(TRY_CAST(measurements AS JSON) -> '$[*]') AS element FROM objects
)
SELECT
    name AS department,
    (SELECT min(departmentid) FROM raw_departments WHERE departmentname = name) AS department_id,
    (SELECT count(DISTINCT objectid) FROM objects WHERE department = name) AS object_count,
    (SELECT count(DISTINCT objectid) FROM objects WHERE department = name AND ispublicdomain) AS public_objects,
    (SELECT count(DISTINCT person ->> 'constituentID') FROM people WHERE department = name) AS constituent_count,
    (
        SELECT max(TRY_CAST(CAST(element -> '$.elementMeasurements.Height' AS VARCHAR) AS DOUBLE))
        FROM elements
        WHERE department = name
    ) AS max_height
FROM (SELECT department AS name FROM objects UNION SELECT departmentname FROM raw_departments)
WHERE name IS NOT NULL
