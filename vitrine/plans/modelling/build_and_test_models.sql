WITH distinct_objects AS (
    SELECT DISTINCT
        * EXCLUDE (constituents, measurements, tags),
        coalesce(json_normalize(TRY_CAST(tags AS JSON)), 'null')
    FROM raw_objects
), measured AS (
    SELECT DISTINCT objectid, element ->> ['elementName', 'elementDescription'] AS texts
    FROM (SELECT objectid, unnest(TRY_CAST(measurements AS JSON) -> '$[*]') AS element FROM raw_objects)
    WHERE len(json_keys(element, '$.elementMeasurements')) > 0
), people AS (
    SELECT DISTINCT
        objectid,
        person ->> ['constituentID', 'role', 'name', 'constituentULAN_URL', 'constituentWikidata_URL', 'gender']
            AS texts
    FROM (SELECT objectid, unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM raw_objects)
), model_keys (model_name, model_key) AS (
    SELECT 'departments_base', CAST(departmentid AS VARCHAR) FROM raw_departments
    UNION ALL
    SELECT 'objects_base', CAST(objectid AS VARCHAR) FROM distinct_objects
    UNION ALL
    SELECT model_name, array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN parts], '-')
    FROM (
        SELECT 'object_measurements' AS model_name, [CAST(objectid AS VARCHAR)] || texts AS parts FROM measured
        UNION ALL
        SELECT 'constituents', [CAST(objectid AS VARCHAR), texts[1]] FROM people
    )
), tests AS (
    SELECT model_name, unnest(['unique', 'not_null']) AS test_name
    FROM (VALUES ('departments_base'), ('objects_base'), ('object_measurements'), ('constituents'))
        AS models (model_name)
)
SELECT
    model_name,
    test_name,
    CAST(coalesce(CASE test_name
        WHEN 'unique' THEN count(model_key) FILTER (WHERE n > 1)
        ELSE sum(n) FILTER (WHERE model_key IS NULL)
    END, 0) AS BIGINT) AS failures,
    CASE failures WHEN 0 THEN 'pass' ELSE 'fail' END AS status,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS model_rows
FROM tests LEFT JOIN (SELECT *, count(*) AS n FROM model_keys GROUP BY ALL) USING (model_name)
GROUP BY model_name, test_name
