WITH past_hits AS (
    SELECT * FROM page_hits WHERE hit_at <= TIMESTAMP '2024-07-01 12:00'
)
SELECT 'recency' AS check_name, object_id, max(hit_at) AS most_recent
FROM page_hits WHERE object_id IS NOT NULL
GROUP BY object_id HAVING max(hit_at) < TIMESTAMP '2024-07-01 12:00' - INTERVAL 90 DAYS
UNION ALL
SELECT 'recency_by_date', object_id, date_trunc('day', max(hit_at))
FROM page_hits WHERE object_id IS NOT NULL
GROUP BY object_id HAVING max(hit_at) < DATE '2024-07-01' - 90
UNION ALL
SELECT 'grouped_recent', object_id, max(hit_at)
FROM past_hits WHERE object_id IS NOT NULL
GROUP BY object_id HAVING max(hit_at) < TIMESTAMP '2024-07-01 12:00' - INTERVAL 90 DAYS
UNION ALL
SELECT 'kiosk_recent', NULL, max(hit_at)
FROM past_hits WHERE platform = 'kiosk'
HAVING count(*) = 0 OR max(hit_at) < TIMESTAMP '2024-07-01 12:00' - INTERVAL 7 DAYS
