WITH edits AS (
    SELECT
        *,
        TRY_CAST(regexp_extract(
            TRY_CAST(body AS JSON) ->> 'metadataDate', '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)Z$', 1
        ) AS TIMESTAMP) AS edited_at
    FROM object_responses
    WHERE status_code = 200
)
SELECT
    response_id,
    object_id,
    edited_at,
    lag(edited_at) OVER (PARTITION BY object_id ORDER BY requested_at, response_id) AS previous_edited_at
FROM edits
WHERE edited_at IS NOT NULL
QUALIFY edited_at < previous_edited_at
