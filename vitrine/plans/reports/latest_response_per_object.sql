SELECT *
FROM object_responses
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
