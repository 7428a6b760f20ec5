WITH loaded AS (
    SELECT objectid AS object_id, count(*) AS num_rows FROM raw_objects GROUP BY objectid
), listed AS (
    SELECT object_id, count(*) AS num_rows FROM object_listing GROUP BY object_id
)
SELECT 'raw_objects' AS source_table, * FROM (FROM loaded EXCEPT FROM listed)
UNION ALL
SELECT 'object_listing', * FROM (FROM listed EXCEPT FROM loaded)
