WITH tested AS (
    SELECT
        *,
        concat_ws(
            ',',
            CASE WHEN objectid IS NULL THEN 'id_null' END,
            CASE WHEN count(objectid) OVER (PARTITION BY objectid) > 1 THEN 'id_repeated' END,
            CASE WHEN title IS NULL OR replace(title, ' ', '') = '' THEN 'title_blank' END,
            CASE WHEN objectbegindate > objectenddate THEN 'years_reversed' END,
            CASE
                WHEN department IS NOT NULL AND NOT EXISTS (FROM raw_departments WHERE departmentname = department)
                THEN 'department_unknown'
            END
        ) AS broken_rules
    FROM raw_objects
)
SELECT
    objectid,
    accessionnumber,
    CASE broken_rules WHEN '' THEN 'published' ELSE 'quarantined' END AS destination,
    broken_rules
FROM tested
