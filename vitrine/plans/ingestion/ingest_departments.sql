WITH newest_list AS (
    SELECT body
    FROM department_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON), '$.departments') = 'ARRAY'
    ORDER BY requested_at DESC, response_id DESC
    LIMIT 1
)
SELECT
    TRY_CAST(regexp_extract(entry -> 'departmentId', '^-?[0-9]+$') AS BIGINT) AS departmentid,
    entry ->> 'displayName' AS departmentname
FROM (SELECT unnest(body -> '$.departments[*]') AS entry FROM newest_list)
WHERE json_type(entry) <> 'NULL'
