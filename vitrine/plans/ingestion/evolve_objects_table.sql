WITH newest AS (
    SELECT object_id AS objectid, body
    FROM object_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
        AND object_id IN (SELECT objectid FROM raw_objects)
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
), sent AS (
    SELECT
        objectid,
        lower(member.key) AS column_name,
        nullif(member.type, 'NULL') AS kind,
        member.value ->> '$' AS text
    FROM newest, json_each(body) AS member
    WHERE lower(member.key) NOT IN (SELECT name FROM pragma_table_info('raw_objects'))
    QUALIFY row_number() OVER (PARTITION BY objectid, column_name ORDER BY member.id DESC) = 1
), new_columns AS (
    SELECT
        column_name,
        CASE
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind LIKE '%BIGINT' AND (kind IS NULL OR TRY_CAST(text AS BIGINT) IS NOT NULL)) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            ELSE 'string'
        END AS column_type
    FROM sent
    GROUP BY column_name
)
SELECT
    objectid,
    column_name,
    column_type,
    CAST(IF(column_type = 'boolean', text, NULL) AS BOOLEAN) AS flag_value,
    CAST(IF(column_type = 'bigint', text, NULL) AS BIGINT) AS integer_value,
    CAST(IF(column_type = 'double', text, NULL) AS DOUBLE) AS number_value,
    IF(column_type = 'string', text, NULL) AS text_value
FROM raw_objects CROSS JOIN new_columns LEFT JOIN sent USING (objectid, column_name)
