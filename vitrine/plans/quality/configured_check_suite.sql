WITH counted (table_name, check_name, failures, tolerated, severity) AS (
    SELECT 'object_listing', 'position_is_unique', count(*), 0, 'error'
    FROM (SELECT 1 FROM object_listing GROUP BY list_position HAVING count(list_position) > 1)
    UNION ALL
    SELECT 'object_listing', 'id_is_present', count(*), 0, 'error'
    FROM object_listing WHERE object_id IS NULL
    UNION ALL
    SELECT 'object_responses', 'id_is_unique', count(*), 0, 'error'
    FROM (SELECT 1 FROM object_responses GROUP BY response_id HAVING count(response_id) > 1)
    UNION ALL
    SELECT 'object_responses', 'request_is_described', count(*), 0, 'error'
    FROM object_responses WHERE object_id IS NULL OR requested_at IS NULL OR elapsed_ms IS NULL
    UNION ALL
    SELECT 'object_responses', 'mostly_answered', IF(count(status_code) < 0.95 * count(*), 1, 0), 0, 'error'
    FROM object_responses
    UNION ALL
    SELECT 'raw_objects', 'has_nested_columns', 4 - count(*), 0, 'error'
    FROM pragma_table_info('raw_objects') WHERE name IN ('additionalimages', 'constituents', 'measurements', 'tags')
    UNION ALL
    SELECT 'raw_objects', 'department_is_known', count(department), 0, 'warn'
    FROM raw_objects ANTI JOIN raw_departments ON department = departmentname
    UNION ALL
    SELECT 'gallery_placements', 'id_is_unique', count(*), 0, 'error'
    FROM (SELECT 1 FROM gallery_placements GROUP BY placement_id HAVING count(placement_id) > 1)
    UNION ALL
    SELECT 'gallery_placements', 'ends_after_start', count(*), 0, 'warn'
    FROM gallery_placements WHERE valid_to <= valid_from
    UNION ALL
    SELECT 'gallery_placements', 'one_open_stay', count(*), 0, 'warn'
    FROM (SELECT 1 FROM gallery_placements WHERE valid_to IS NULL GROUP BY object_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'page_hits', 'id_is_present', count(*), 0, 'error'
    FROM page_hits WHERE hit_id IS NULL
    UNION ALL
    SELECT 'page_hits', 'copies_are_exact', count(*), 0, 'error'
    FROM (SELECT 1 FROM (SELECT DISTINCT * FROM page_hits) GROUP BY hit_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'page_hits', 'platform_is_known', count(*), 100, 'warn'
    FROM page_hits WHERE platform IS NULL OR platform NOT IN ('web', 'android', 'ios', 'kiosk')
)
SELECT table_name, check_name, failures, IF(failures > tolerated, severity, 'pass') AS status
FROM counted
