WITH newest AS (
    SELECT object_id, body
    FROM object_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
), objects AS (
    SELECT
        TRY_CAST(regexp_extract(body -> 'objectID', '^-?[0-9]+$') AS BIGINT) AS objectid,
        [
            TRY_CAST(regexp_extract(item, '^-?[0-9]+$') AS BIGINT)
            FOR item IN json_extract(body, ['objectBeginDate', 'objectEndDate'])
        ] AS years,
        [
            CASE json_type(item) WHEN 'BOOLEAN' THEN item END
            FOR item IN json_extract(body, ['isHighlight', 'isPublicDomain', 'isTimelineWork'])
        ] AS flags,
        [
            CASE WHEN json_type(item) NOT IN ('ARRAY', 'OBJECT') THEN item ->> '$' END
            FOR item IN json_extract(body, [
                'accessionNumber', 'accessionYear', 'primaryImage', 'primaryImageSmall', 'department', 'objectName',
                'title', 'culture', 'period', 'dynasty', 'reign', 'portfolio', 'artistRole', 'artistPrefix',
                'artistDisplayName', 'artistDisplayBio', 'artistSuffix', 'artistAlphaSort', 'artistNationality',
                'artistBeginDate', 'artistEndDate', 'artistGender', 'artistWikidata_URL', 'artistULAN_URL',
                'objectDate', 'medium', 'dimensions', 'creditLine', 'geographyType', 'city', 'state', 'county',
                'country', 'region', 'subregion', 'locale', 'locus', 'excavation', 'river', 'classification',
                'rightsAndReproduction', 'linkResource', 'metadataDate', 'repository', 'objectURL',
                'objectWikidata_URL', 'GalleryNumber'
            ])
        ] AS texts,
        body ->> 'additionalImages' AS additionalimages,
        body ->> 'constituents' AS constituents,
        body ->> 'measurements' AS measurements,
        body ->> 'tags' AS tags
    FROM object_listing JOIN newest USING (object_id)
), newest_list AS (
    SELECT body
    FROM department_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON), '$.departments') = 'ARRAY'
    ORDER BY requested_at DESC, response_id DESC
    LIMIT 1
), departments AS (
    SELECT TRY_CAST(regexp_extract(entry -> 'departmentId', '^-?[0-9]+$') AS BIGINT) AS departmentid
    FROM (SELECT unnest(body -> '$.departments[*]') AS entry FROM newest_list)
    WHERE json_type(entry) <> 'NULL'
), distinct_objects AS (
    SELECT DISTINCT
        * EXCLUDE (constituents, measurements, tags),
        coalesce(json_normalize(TRY_CAST(tags AS JSON)), 'null')
    FROM objects
), measured AS (
    SELECT DISTINCT objectid, element ->> ['elementName', 'elementDescription'] AS texts
    FROM (SELECT objectid, unnest(TRY_CAST(measurements AS JSON) -> '$[*]') AS element FROM objects)
    WHERE len(json_keys(element, '$.elementMeasurements')) > 0
), people AS (
    SELECT DISTINCT
        objectid,
        person ->> ['constituentID', 'role', 'name', 'constituentULAN_URL', 'constituentWikidata_URL', 'gender']
            AS texts
    FROM (SELECT objectid, unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM objects)
), model_keys (model_name, model_key) AS (
    SELECT 'departments_base', CAST(departmentid AS VARCHAR) FROM departments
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
