SELECT
    objectid,
    ispublicdomain,
    culture,
    classification,
    md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN parts], '-')) AS row_key,
    md5(array_to_string([coalesce(part, '') FOR part IN parts], '-')) AS legacy_key,
    md5(title) AS title_md5
FROM (
    SELECT *, [CAST(objectid AS VARCHAR), CAST(ispublicdomain AS VARCHAR), culture, classification] AS parts
    FROM raw_objects
)
