WITH flagged AS (
    SELECT
        CAST(requested_at AS DATE) AS request_day,
        status_code IS DISTINCT FROM 200 AS is_refused,
        status_code = 200 AND json_type(TRY_CAST(body AS JSON)) IS DISTINCT FROM 'OBJECT' AS is_garbled,
        elapsed_ms > 1000 AS is_slow
    FROM object_responses
)
SELECT
    request_day,
    count(*) AS responses,
    count(*) FILTER (WHERE is_refused) AS bad_status,
    count(*) FILTER (WHERE is_garbled) AS bad_body,
    count(*) FILTER (WHERE is_slow) AS slow,
    count(*) FILTER (WHERE is_refused OR is_garbled OR is_slow) AS failing,
    CASE WHEN failing > responses / 5 THEN 'error' WHEN failing > responses / 10 THEN 'warn' ELSE 'pass' END AS status
FROM flagged
GROUP BY request_day
