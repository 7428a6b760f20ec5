WITH days AS (
    SELECT
        platform,
        CAST(hit_at AS DATE) AS metric_day,
        CAST(sum(total_bytes) AS BIGINT) AS day_bytes,
        CASE WHEN day_bytes > 0 THEN ln(day_bytes) ELSE 0 END AS level
    FROM page_hits
    WHERE hit_at IS NOT NULL
    GROUP BY platform, metric_day
), changes AS (
    SELECT * EXCLUDE (level), level - lag(level, 1, 0) OVER (PARTITION BY platform ORDER BY metric_day) AS test_value
    FROM days
), trends AS (
    SELECT
        *,
        avg(test_value) OVER week_before AS rolling_mean,
        stddev_samp(test_value) OVER week_before AS rolling_stdev
    FROM changes
    WINDOW week_before AS (PARTITION BY platform ORDER BY metric_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, (test_value - rolling_mean) / nullif(rolling_stdev, 0) AS sigma
FROM trends
WHERE DATE '2024-07-01' - metric_day BETWEEN 1 AND 14 AND abs(sigma) > 3
