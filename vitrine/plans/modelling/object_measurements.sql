WITH measured AS (
    SELECT
        objectid AS object_id,
        element ->> 'elementName' AS measurement_element_name,
        element ->> 'elementDescription' AS measurement_element_description,
        max(TRY_CAST(CAST(element -> '$.elementMeasurements.Depth' AS VARCHAR) AS DOUBLE)) AS depth,
        max(TRY_CAST(CAST(element -> '$.elementMeasurements.Height' AS VARCHAR) AS DOUBLE)) AS height,
        max(TRY_CAST(CAST(element -> '$.elementMeasurements.Width' AS VARCHAR) AS DOUBLE)) AS width
    FROM (SELECT objectid, unnest(TRY_CAST(measurements AS JSON) -> '$[*]') AS element FROM raw_objects)
    WHERE len(json_keys(element, '$.elementMeasurements')) > 0
    GROUP BY ALL
)
SELECT
    md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_')
        FOR part IN [CAST(object_id AS VARCHAR), measurement_element_name, measurement_element_description]
    ], '-')) AS unique_id,
    *
FROM measured
