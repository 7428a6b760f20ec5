WITH first_answers AS (
    SELECT * FROM object_responses
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at, response_id) = 1
)
SELECT
    object_id,
    CASE
        WHEN status_code IS NULL THEN 'no_answer'
        WHEN status_code <> 200 THEN 'failed'
        WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN 'fetched'
        ELSE 'invalid'
    END AS outcome,
    status_code,
    CASE outcome WHEN 'fetched' THEN body END AS body
FROM (SELECT DISTINCT object_id FROM object_listing) LEFT JOIN first_answers USING (object_id)
