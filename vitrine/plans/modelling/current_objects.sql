WITH versions AS (
    SELECT
        TRY_CAST(regexp_extract(
            metadatadate, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)Z$', 1
        ) AS TIMESTAMP) AS edited_at,
        *
    FROM raw_objects
    WHERE objectid IS NOT NULL
)
SELECT * EXCLUDE (edited_at), edited_at
FROM (SELECT DISTINCT ON (objectid) * FROM versions ORDER BY ALL DESC NULLS LAST)
