WITH observed AS (
    SELECT *, TRY_CAST(body AS JSON) ->> ['title', 'department', 'classification', 'GalleryNumber'] AS tracked
    FROM object_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
), compared AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER in_order AS opens
    FROM observed
    WINDOW in_order AS (PARTITION BY object_id ORDER BY requested_at, response_id)
), numbered AS (
    SELECT *, CAST(count_if(opens) OVER in_order AS INTEGER) AS version_no
    FROM compared
    WINDOW in_order AS (PARTITION BY object_id ORDER BY requested_at, response_id)
)
SELECT
    object_id,
    version_no,
    tracked[1] AS title,
    tracked[2] AS department,
    tracked[3] AS classification,
    tracked[4] AS gallery_number,
    min(requested_at) AS valid_from,
    lead(min(requested_at)) OVER (PARTITION BY object_id ORDER BY version_no) AS valid_to,
    count(*) AS responses
FROM numbered
GROUP BY object_id, version_no, tracked
