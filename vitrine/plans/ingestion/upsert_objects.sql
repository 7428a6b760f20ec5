WITH candidates AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            TRY_CAST(body AS JSON) ->> 'metadataDate', '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)Z$', 1
        ) AS TIMESTAMP) AS edited_at
    FROM object_responses
    WHERE status_code = 200
), winners AS (
    SELECT * FROM candidates
    WHERE edited_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY edited_at DESC, response_id DESC) = 1
), stored AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            metadatadate, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)Z$', 1
        ) AS TIMESTAMP) AS stored_edit
    FROM raw_objects
), applied AS (
    SELECT * FROM winners
    WHERE NOT EXISTS (SELECT 1 FROM stored WHERE objectid = object_id AND stored_edit >= edited_at)
)
SELECT objectid, 'kept' AS action, title, department, gallerynumber, metadatadate
FROM raw_objects ANTI JOIN applied ON objectid = object_id
UNION ALL
SELECT
    object_id,
    CASE WHEN object_id IN (SELECT objectid FROM raw_objects) THEN 'updated' ELSE 'inserted' END,
    body ->> 'title',
    body ->> 'department',
    body ->> 'GalleryNumber',
    body ->> 'metadataDate'
FROM applied
