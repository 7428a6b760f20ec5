SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, artistdisplayname NULLS LAST) AS INTEGER) AS value_rank,
    artistdisplayname AS column_value,
    count(*) AS row_count
FROM raw_objects
WHERE ispublicdomain
GROUP BY artistdisplayname
QUALIFY value_rank <= 50
UNION ALL
SELECT 1, 'unknown', 0
WHERE NOT EXISTS (FROM raw_objects WHERE ispublicdomain)
