WITH people AS (
    SELECT objectid, unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM raw_objects
), tagged AS (
    SELECT objectid, unnest(TRY_CAST(tags AS JSON) -> '$[*]') AS tag FROM raw_objects
), sizes AS (
    SELECT
        objectid AS id,
        max(TRY_CAST(CAST(element -> '$.elementMeasurements.Height' AS VARCHAR) AS DOUBLE)) AS max_height,
        max(TRY_CAST(CAST(element -> '$.elementMeasurements.Width' AS VARCHAR) AS DOUBLE)) AS max_width
    FROM (SELECT objectid, unnest(TRY_CAST(measurements AS JSON) -> '$[*]') AS element FROM raw_objects)
    GROUP BY objectid
), open_stays AS (
    SELECT object_id AS id, gallery_number
    FROM gallery_placements
    WHERE valid_to IS NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY valid_from DESC, placement_id DESC) = 1
)
SELECT
    id AS object_id,
    (SELECT count(DISTINCT person ->> 'constituentID') FROM people WHERE objectid = id) AS constituent_count,
    (SELECT count(DISTINCT tag ->> 'term') FROM tagged WHERE objectid = id) AS tag_count,
    max_height,
    max_width,
    gallery_number AS current_gallery,
    (SELECT count(DISTINCT hit_id) FROM page_hits WHERE page_hits.object_id = id) AS hits,
    (SELECT count(DISTINCT visitor_id) FROM page_hits WHERE page_hits.object_id = id) AS visitors
FROM (SELECT DISTINCT objectid AS id FROM raw_objects WHERE objectid IS NOT NULL)
LEFT JOIN sizes USING (id)
LEFT JOIN open_stays USING (id)
