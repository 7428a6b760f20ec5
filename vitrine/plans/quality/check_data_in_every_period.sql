WITH hits AS (
    SELECT * FROM page_hits WHERE hit_at < TIMESTAMP '2024-07-01'
), days AS (
    SELECT unnest(range(earliest, latest, INTERVAL 1 DAY)) AS period_start
    FROM (SELECT CAST(min(hit_at) AS DATE) AS earliest, CAST(max(hit_at) AS DATE) AS latest FROM hits)
)
SELECT 'day' AS check_name, period_start
FROM days ANTI JOIN hits ON date_trunc('day', hit_at) = period_start
UNION ALL
SELECT 'three_days', period_start
FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-07-01', INTERVAL 3 DAYS) AS spans (period_start)
ANTI JOIN hits ON hit_at >= period_start AND hit_at < period_start + INTERVAL 3 DAYS
UNION ALL
SELECT 'kiosk_hour', period_start
FROM range(TIMESTAMP '2024-05-01', TIMESTAMP '2024-05-15', INTERVAL 1 HOUR) AS hours (period_start)
ANTI JOIN hits ON platform = 'kiosk' AND date_trunc('hour', hit_at) = period_start
WHERE hour(period_start) BETWEEN 9 AND 17
