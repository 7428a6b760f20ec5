WITH stays AS (
    SELECT placement_id, object_id, valid_from AS lower_bound, coalesce(valid_to, DATE '2099-01-01') AS upper_bound
    FROM gallery_placements
), paired AS (
    SELECT *, lead(lower_bound) OVER in_order AS next_lower_bound, lead(placement_id) OVER in_order IS NULL AS is_last
    FROM stays
    WINDOW in_order AS (PARTITION BY object_id ORDER BY lower_bound NULLS LAST, upper_bound, placement_id)
)
SELECT 'allowed' AS gaps, placement_id, object_id, lower_bound, upper_bound, next_lower_bound
FROM paired WHERE (lower_bound < upper_bound AND (is_last OR upper_bound <= next_lower_bound)) IS NOT TRUE
UNION ALL
SELECT 'not_allowed', placement_id, object_id, lower_bound, upper_bound, next_lower_bound
FROM paired WHERE (lower_bound <= upper_bound AND (is_last OR upper_bound = next_lower_bound)) IS NOT TRUE
UNION ALL
SELECT 'required', placement_id, object_id, lower_bound, upper_bound, next_lower_bound
FROM paired WHERE (lower_bound < upper_bound AND (is_last OR upper_bound < next_lower_bound)) IS NOT TRUE
