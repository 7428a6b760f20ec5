WITH refetched AS (
    SELECT object_id, body
    FROM object_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AND requested_at >= DATE '2024-03-01'
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
), people AS (
    SELECT object_id, unnest(body -> '$.constituents[*]') AS person, 'refreshed' AS origin FROM refetched
    UNION ALL
    SELECT objectid, unnest(TRY_CAST(constituents AS JSON) -> '$[*]'), 'stored'
    FROM raw_objects ANTI JOIN refetched ON objectid = object_id
)
SELECT DISTINCT
    object_id,
    person ->> 'constituentID' AS constituent_id,
    person ->> 'role' AS constituent_role,
    person ->> 'name' AS constituent_name,
    origin
FROM people
WHERE object_id IS NOT NULL AND json_type(person) = 'OBJECT'
