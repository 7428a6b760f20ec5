WITH newest AS (
    SELECT object_id, body
    FROM object_responses
    WHERE status_code = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY requested_at DESC, response_id DESC) = 1
), usual_keys AS (
    SELECT unnest([
        'objectID', 'isHighlight', 'accessionNumber', 'accessionYear', 'isPublicDomain', 'primaryImage',
        'primaryImageSmall', 'additionalImages', 'constituents', 'department', 'objectName', 'title', 'culture',
        'period', 'dynasty', 'reign', 'portfolio', 'artistRole', 'artistPrefix', 'artistDisplayName',
        'artistDisplayBio', 'artistSuffix', 'artistAlphaSort', 'artistNationality', 'artistBeginDate',
        'artistEndDate', 'artistGender', 'artistWikidata_URL', 'artistULAN_URL', 'objectDate', 'objectBeginDate',
        'objectEndDate', 'medium', 'dimensions', 'measurements', 'creditLine', 'geographyType', 'city', 'state',
        'county', 'country', 'region', 'subregion', 'locale', 'locus', 'excavation', 'river', 'classification',
        'rightsAndReproduction', 'linkResource', 'metadataDate', 'repository', 'objectURL', 'tags',
        'objectWikidata_URL', 'isTimelineWork', 'GalleryNumber'
    ]) AS name
), members AS (
    SELECT object_id, name, member.value
    FROM newest, json_each(body) AS member, usual_keys
    WHERE lower(member.key) = lower(name)
    QUALIFY row_number() OVER (PARTITION BY object_id, name ORDER BY member.key = name DESC, member.id DESC) = 1
), respelt AS (
    SELECT object_id, json_group_object(name, value) AS body FROM members GROUP BY object_id
)
SELECT
    TRY_CAST(regexp_extract(body -> 'objectID', '^-?[0-9]+$') AS BIGINT) AS objectid,
    CASE json_type(body, 'isHighlight') WHEN 'BOOLEAN' THEN (body ->> 'isHighlight') = 'true' END
        AS ishighlight,
    json_value(body, 'accessionNumber') ->> '$' AS accessionnumber,
    json_value(body, 'accessionYear') ->> '$' AS accessionyear,
    CASE json_type(body, 'isPublicDomain') WHEN 'BOOLEAN' THEN (body ->> 'isPublicDomain') = 'true' END
        AS ispublicdomain,
    json_value(body, 'primaryImage') ->> '$' AS primaryimage,
    json_value(body, 'primaryImageSmall') ->> '$' AS primaryimagesmall,
    body ->> 'additionalImages' AS additionalimages,
    body ->> 'constituents' AS constituents,
    json_value(body, 'department') ->> '$' AS department,
    json_value(body, 'objectName') ->> '$' AS objectname,
    json_value(body, 'title') ->> '$' AS title,
    json_value(body, 'culture') ->> '$' AS culture,
    json_value(body, 'period') ->> '$' AS period,
    json_value(body, 'dynasty') ->> '$' AS dynasty,
    json_value(body, 'reign') ->> '$' AS reign,
    json_value(body, 'portfolio') ->> '$' AS portfolio,
    json_value(body, 'artistRole') ->> '$' AS artistrole,
    json_value(body, 'artistPrefix') ->> '$' AS artistprefix,
    json_value(body, 'artistDisplayName') ->> '$' AS artistdisplayname,
    json_value(body, 'artistDisplayBio') ->> '$' AS artistdisplaybio,
    json_value(body, 'artistSuffix') ->> '$' AS artistsuffix,
    json_value(body, 'artistAlphaSort') ->> '$' AS artistalphasort,
    json_value(body, 'artistNationality') ->> '$' AS artistnationality,
    json_value(body, 'artistBeginDate') ->> '$' AS artistbegindate,
    json_value(body, 'artistEndDate') ->> '$' AS artistenddate,
    json_value(body, 'artistGender') ->> '$' AS artistgender,
    json_value(body, 'artistWikidata_URL') ->> '$' AS artistwikidata_url,
    json_value(body, 'artistULAN_URL') ->> '$' AS artistulan_url,
    json_value(body, 'objectDate') ->> '$' AS objectdate,
    TRY_CAST(regexp_extract(body -> 'objectBeginDate', '^-?[0-9]+$') AS BIGINT) AS objectbegindate,
    TRY_CAST(regexp_extract(body -> 'objectEndDate', '^-?[0-9]+$') AS BIGINT) AS objectenddate,
    json_value(body, 'medium') ->> '$' AS medium,
    json_value(body, 'dimensions') ->> '$' AS dimensions,
    body ->> 'measurements' AS measurements,
    json_value(body, 'creditLine') ->> '$' AS creditline,
    json_value(body, 'geographyType') ->> '$' AS geographytype,
    json_value(body, 'city') ->> '$' AS city,
    json_value(body, 'state') ->> '$' AS state,
    json_value(body, 'county') ->> '$' AS county,
    json_value(body, 'country') ->> '$' AS country,
    json_value(body, 'region') ->> '$' AS region,
    json_value(body, 'subregion') ->> '$' AS subregion,
    json_value(body, 'locale') ->> '$' AS locale,
    json_value(body, 'locus') ->> '$' AS locus,
    json_value(body, 'excavation') ->> '$' AS excavation,
    json_value(body, 'river') ->> '$' AS river,
    json_value(body, 'classification') ->> '$' AS classification,
    json_value(body, 'rightsAndReproduction') ->> '$' AS rightsandreproduction,
    json_value(body, 'linkResource') ->> '$' AS linkresource,
    json_value(body, 'metadataDate') ->> '$' AS metadatadate,
    json_value(body, 'repository') ->> '$' AS repository,
    json_value(body, 'objectURL') ->> '$' AS objecturl,
    body ->> 'tags' AS tags,
    json_value(body, 'objectWikidata_URL') ->> '$' AS objectwikidata_url,
    CASE json_type(body, 'isTimelineWork') WHEN 'BOOLEAN' THEN (body ->> 'isTimelineWork') = 'true' END
        AS istimelinework,
    json_value(body, 'GalleryNumber') ->> '$' AS gallerynumber
FROM object_listing SEMI JOIN newest USING (object_id) LEFT JOIN respelt USING (object_id)
