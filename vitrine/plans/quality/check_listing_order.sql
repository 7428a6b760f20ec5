WITH paired AS (
    SELECT
        *,
        lag(object_id) OVER (ORDER BY list_position) AS id_before,
        lag(object_id) OVER (ORDER BY list_position DESC) AS id_after
    FROM object_listing
)
SELECT 'increasing' AS check_name, list_position, object_id, id_before AS previous_id
FROM paired WHERE object_id <= id_before
UNION ALL
SELECT 'step', list_position, object_id, id_before
FROM paired WHERE CAST(object_id AS HUGEINT) - id_before <> 1
UNION ALL
SELECT 'decreasing', list_position, object_id, id_after
FROM paired WHERE object_id >= id_after
