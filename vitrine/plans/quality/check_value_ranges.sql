SELECT 'latitude' AS check_name, hit_id, latitude AS checked_value
FROM page_hits WHERE abs(latitude) > 90
UNION ALL
SELECT 'dwell', hit_id, dwell_seconds
FROM page_hits WHERE dwell_seconds <= 0 OR dwell_seconds >= 3600
UNION ALL
SELECT 'image_size', hit_id, image_bytes
FROM page_hits WHERE image_bytes > 350000
UNION ALL
SELECT 'kiosk_dwell', hit_id, dwell_seconds
FROM page_hits WHERE platform = 'kiosk' AND dwell_seconds < 5
