WITH lists AS (
    SELECT objectid, 'tag' AS entry_kind, '$.term' AS path, TRY_CAST(tags AS JSON) -> '$[*]' AS items FROM raw_objects
    UNION ALL
    SELECT objectid, 'image', '$', TRY_CAST(additionalimages AS JSON) -> '$[*]' FROM raw_objects
)
SELECT objectid AS object_id, entry_kind, item ->> path AS entry, CAST(min(place) AS INTEGER) AS first_position
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists)
WHERE objectid IS NOT NULL AND json_type(item, path) = 'VARCHAR' AND entry <> ''
GROUP BY ALL
