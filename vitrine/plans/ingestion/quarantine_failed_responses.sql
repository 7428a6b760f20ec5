WITH tested AS (
    SELECT
        *,
        CASE
            WHEN status_code IS NULL THEN 'no_answer'
            WHEN status_code <> 200 THEN 'bad_status'
            WHEN coalesce(body, '') = '' THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_an_object'
        END AS reason
    FROM object_responses
)
SELECT
    response_id,
    object_id,
    status_code,
    reason,
    EXISTS (
        SELECT 1 FROM tested AS later
        WHERE later.object_id = failed.object_id AND later.reason IS NULL AND later.requested_at > failed.requested_at
    ) AS recovered
FROM tested AS failed
WHERE reason IS NOT NULL
