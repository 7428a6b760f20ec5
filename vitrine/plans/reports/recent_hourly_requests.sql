SELECT
    date_hour,
    count(response_id) AS requests,
    count(response_id) FILTER (WHERE status_code IS DISTINCT FROM 200) AS failures,
    avg(elapsed_ms) AS mean_elapsed_ms
FROM range(TIMESTAMP '2024-06-16', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) AS hours (date_hour)
LEFT JOIN object_responses ON date_trunc('hour', requested_at) = date_hour
GROUP BY date_hour
