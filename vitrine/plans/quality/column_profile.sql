WITH cells AS (
    SELECT name, text, true AS is_cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM raw_objects) UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT
    name AS column_name,
    CAST(cid + 1 AS INTEGER) AS column_index,
    count(is_cell) - count(text) AS null_count,
    count(*) FILTER (WHERE text = '') AS empty_count,
    count(DISTINCT text) AS distinct_count,
    CAST(min(length(text)) AS INTEGER) AS min_length,
    CAST(max(length(text)) AS INTEGER) AS max_length,
    count(text) / nullif(count(is_cell), 0) AS not_null_proportion
FROM pragma_table_info('raw_objects') LEFT JOIN cells USING (name)
GROUP BY name, cid
