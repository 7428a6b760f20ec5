WITH deciding AS (
    SELECT object_id, response_id, status_code, TRY_CAST(body AS JSON) AS record
    FROM object_responses
    WHERE status_code = 404 OR (status_code = 200 AND json_type(record) = 'OBJECT')
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
)
SELECT
    object_id,
    response_id,
    record ->> 'title' AS title,
    record ->> 'department' AS department,
    record ->> 'metadataDate' AS metadata_date
FROM deciding
WHERE status_code = 200
