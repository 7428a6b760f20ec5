WITH measured AS (
    SELECT
        object_id,
        min(elapsed_ms) AS shortest,
        max(elapsed_ms) AS longest,
        avg(elapsed_ms) AS mean,
        sum(elapsed_ms) AS total,
        stddev_samp(elapsed_ms) AS spread
    FROM object_responses
    GROUP BY object_id
)
SELECT 'min' AS check_name, object_id, shortest AS observed
FROM measured WHERE shortest < 30
UNION ALL
SELECT 'max', object_id, longest
FROM measured WHERE longest > 10000
UNION ALL
SELECT 'mean', object_id, mean
FROM measured WHERE mean NOT BETWEEN 40 AND 1000
UNION ALL
SELECT 'sum', object_id, total
FROM measured WHERE total NOT BETWEEN 50 AND 20000
UNION ALL
SELECT 'stdev', object_id, spread
FROM measured WHERE spread > 400.1
