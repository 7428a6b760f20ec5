WITH visitors AS (
    SELECT visitor_id, CAST(sum(total_bytes) AS BIGINT) AS visitor_bytes
    FROM page_hits
    WHERE visitor_id IS NOT NULL AND total_bytes IS NOT NULL
    GROUP BY visitor_id
)
SELECT *, (visitor_bytes - mean_bytes) / nullif(stdev_bytes, 0) AS sigma
FROM (
    SELECT *, avg(visitor_bytes) OVER () AS mean_bytes, stddev_samp(visitor_bytes) OVER () AS stdev_bytes
    FROM visitors
)
WHERE abs(sigma) > 3
