SELECT 'in_set' AS check_name, hit_id, platform
FROM page_hits WHERE platform IS NULL OR platform NOT IN ('web', 'android', 'ios', 'kiosk')
UNION ALL
SELECT 'accepted_values', hit_id, platform
FROM page_hits WHERE platform NOT IN ('web', 'android', 'ios', 'kiosk')
UNION ALL
SELECT 'not_in_set', hit_id, platform
FROM page_hits WHERE platform IN ('kiosk', 'Web')
