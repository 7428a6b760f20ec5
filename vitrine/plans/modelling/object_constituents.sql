WITH people AS (
    SELECT DISTINCT
        objectid AS object_id,
        person ->> 'constituentID' AS constituent_id,
        person ->> 'role' AS constituent_role,
        person ->> 'name' AS constituent_name,
        person ->> 'constituentULAN_URL' AS constituent_ulan_url,
        person ->> 'constituentWikidata_URL' AS constituent_wikidata_url,
        person ->> 'gender' AS constituent_gender
    FROM (SELECT objectid, unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM raw_objects)
)
SELECT
    md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [CAST(object_id AS VARCHAR), constituent_id]
    ], '-')) AS unique_id,
    *
FROM people
