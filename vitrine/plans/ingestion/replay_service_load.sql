WITH pages AS (
    SELECT page_no, body -> '$.objectIDs[*]' AS elements
    FROM listing_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON), '$.objectIDs') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY requested_at, response_id) = 1
), listing AS (
    SELECT row_number() OVER (ORDER BY page_no, place) AS list_position, object_id
    FROM (
        SELECT *, TRY_CAST(regexp_extract(element, '^-?[0-9]+$') AS BIGINT) AS object_id
        FROM (SELECT page_no, unnest(elements) AS element, generate_subscripts(elements, 1) AS place FROM pages)
    )
    WHERE object_id IS NOT NULL
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY object_id ORDER BY requested_at, response_id) AS attempt,
        status_code IS NULL OR status_code = 429 OR status_code >= 500 AS is_busy
    FROM object_responses
), last_used AS (
    SELECT * FROM numbered
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY is_busy, IF(is_busy, -attempt, attempt)) = 1
)
SELECT
    list_position,
    object_id,
    coalesce(attempt, 0) AS attempts,
    CASE
        WHEN is_busy IS NOT FALSE THEN 'pending'
        WHEN status_code <> 200 THEN 'failed'
        WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN 'loaded'
        ELSE 'invalid'
    END AS outcome,
    CASE outcome WHEN 'loaded' THEN json_value(TRY_CAST(body AS JSON), 'title') ->> '$' END AS title
FROM listing LEFT JOIN last_used USING (object_id)
