WITH newest AS (
    SELECT object_id, body
    FROM object_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
), newest_list AS (
    SELECT body
    FROM department_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON), '$.departments') = 'ARRAY'
    ORDER BY requested_at DESC, response_id DESC
    LIMIT 1
)
SELECT
    'objects' AS table_name,
    count(*) AS row_count,
    count(DISTINCT TRY_CAST(regexp_extract(body -> 'objectID', '^-?[0-9]+$') AS BIGINT)) AS id_count,
    57 AS column_count
FROM object_listing JOIN newest USING (object_id)
UNION ALL
SELECT
    'departments',
    count(*),
    count(DISTINCT TRY_CAST(regexp_extract(entry -> 'departmentId', '^-?[0-9]+$') AS BIGINT)),
    2
FROM (SELECT unnest(body -> '$.departments[*]') AS entry FROM newest_list)
WHERE json_type(entry) <> 'NULL'
