WITH RECURSIVE mentions AS (
    SELECT DISTINCT
        TRY_CAST(regexp_extract(person -> 'constituentID', '^-?[0-9]+$') AS BIGINT) AS id,
        nullif(person ->> 'constituentULAN_URL', '') AS ulan_url,
        nullif(person ->> 'constituentWikidata_URL', '') AS wikidata_url
    FROM (SELECT unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM raw_objects)
    WHERE id IS NOT NULL
), links (source, target) AS (
    SELECT a.id, b.id FROM mentions AS a JOIN mentions AS b USING (ulan_url)
    UNION
    SELECT a.id, b.id FROM mentions AS a JOIN mentions AS b USING (wikidata_url)
), reachable (constituent_id, other) AS (
    SELECT id, id FROM mentions
    UNION
    SELECT constituent_id, target FROM reachable JOIN links ON other = source
)
SELECT constituent_id, min(other) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY constituent_id
