SELECT
    department,
    CASE
        WHEN objectbegindate < 1400 THEN 0
        WHEN objectbegindate >= 2000 THEN 13
        ELSE CAST((objectbegindate - 1400) // 50 + 1 AS INTEGER)
    END AS bucket,
    count(*) AS row_count
FROM raw_objects
GROUP BY ALL
