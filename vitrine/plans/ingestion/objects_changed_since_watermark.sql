WITH edits AS (
    SELECT
        in_production,
        objectid,
        TRY_CAST(regexp_extract(
            metadatadate, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)Z$', 1
        ) AS TIMESTAMP) AS edited_at
    FROM (
        SELECT false AS in_production, objectid, metadatadate FROM raw_objects
        UNION ALL
        SELECT true, objectid, metadatadate FROM prod_objects
    )
), newest AS (
    SELECT coalesce(max(edited_at), TIMESTAMP '1970-01-01')
    FROM edits
    WHERE in_production AND edited_at <= TIMESTAMP '2024-07-01'
)
SELECT objectid, edited_at, (FROM newest) AS watermark
FROM edits
WHERE NOT in_production AND edited_at > (FROM newest)
