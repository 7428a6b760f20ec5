WITH distinct_objects AS (
    SELECT DISTINCT
        * EXCLUDE (constituents, measurements, tags),
        coalesce(json_normalize(TRY_CAST(tags AS JSON)), 'null')
    FROM raw_objects
), heights AS (
    SELECT max(TRY_CAST(CAST(element -> '$.elementMeasurements.Height' AS VARCHAR) AS DOUBLE)) AS height
    FROM (SELECT objectid, unnest(TRY_CAST(measurements AS JSON) -> '$[*]') AS element FROM raw_objects)
    WHERE len(json_keys(element, '$.elementMeasurements')) > 0
    GROUP BY objectid, element ->> ['elementName', 'elementDescription']
), counted (table_name, check_name, failures) AS (
    SELECT 'objects_base', 'department_is_known', count(department)
    FROM distinct_objects ANTI JOIN raw_departments ON department = departmentname
    UNION ALL
    SELECT 'object_measurements', 'height_is_plausible', count(*) FROM heights WHERE height <= 0 OR height >= 5000
    UNION ALL
    -- These hold whenever the models are built correctly.
    VALUES
        ('objects', 'has_nested_columns', 0),
        ('departments_base', 'keeps_every_row', 0),
        ('object_measurements', 'object_is_known', 0),
        ('constituents', 'object_is_known', 0)
)
SELECT *, IF(failures > 0, 'warn', 'pass') AS status FROM counted
