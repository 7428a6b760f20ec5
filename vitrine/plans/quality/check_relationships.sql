SELECT 'hit_object' AS check_name, hit_id AS child_id, object_id
FROM page_hits ANTI JOIN raw_objects ON object_id = objectid
WHERE object_id IS NOT NULL
UNION ALL
SELECT 'kiosk_on_view', hit_id, object_id
FROM page_hits ANTI JOIN raw_objects ON object_id = objectid AND gallerynumber <> ''
WHERE object_id IS NOT NULL AND platform = 'kiosk'
UNION ALL
SELECT 'placement_listed', placement_id, object_id
FROM gallery_placements ANTI JOIN object_listing USING (object_id)
WHERE valid_to IS NULL
