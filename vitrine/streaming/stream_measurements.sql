WITH elements AS (
    SELECT response_id, object_id, unnest(TRY_CAST(body AS JSON) -> '$.measurements[*]') AS element
    FROM object_responses
    WHERE status_code = 200
)
SELECT
    response_id,
    object_id,
    element ->> 'elementName' AS element_name,
    element ->> 'elementDescription' AS element_description,
    max(TRY_CAST(CAST(element -> '$.elementMeasurements.Depth' AS VARCHAR) AS DOUBLE)) AS depth,
    max(TRY_CAST(CAST(element -> '$.elementMeasurements.Height' AS VARCHAR) AS DOUBLE)) AS height,
    max(TRY_CAST(CAST(element -> '$.elementMeasurements.Width' AS VARCHAR) AS DOUBLE)) AS width
FROM elements
WHERE len(json_keys(element, '$.elementMeasurements')) > 0
GROUP BY ALL
