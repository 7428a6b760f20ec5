WITH entries AS (
    SELECT response_id, requested_at, entry.key AS json_key, arg_max(entry.type, entry.id) AS type_name
    FROM (SELECT * FROM object_responses WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'),
        json_each(TRY_CAST(body AS JSON)) AS entry
    GROUP BY ALL
)
SELECT
    json_key,
    CASE
        WHEN type_name IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN type_name = 'VARCHAR' THEN 'string'
        ELSE lower(type_name)
    END AS json_type,
    count(*) AS responses,
    min(requested_at) AS first_seen,
    max(requested_at) AS last_seen,
    lower(json_key) IN (SELECT column_name FROM (DESCRIBE raw_objects)) AS is_known
FROM entries
GROUP BY json_key, json_type
