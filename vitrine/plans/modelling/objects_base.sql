-- The loaded columns and their names in the model, in the model's order.
SELECT DISTINCT
    objectid AS object_id,
    ishighlight AS is_highlight,
    accessionnumber AS accession_number,
    accessionyear AS accession_year,
    ispublicdomain AS is_public_domain,
    primaryimage AS primary_image,
    primaryimagesmall AS primary_image_small,
    additionalimages AS addiational_image,
    department,
    objectname AS object_name,
    title,
    culture,
    period,
    dynasty,
    reign,
    portfolio,
    artistrole AS artist_role,
    artistprefix AS artist_prefix,
    artistdisplayname AS artist_display_name,
    artistdisplaybio AS artist_display_bio,
    artistsuffix AS artist_suffix,
    artistalphasort AS artist_alpha_sort,
    artistnationality AS artist_nationality,
    artistbegindate AS artist_begin_date,
    artistenddate AS artist_end_date,
    artistgender AS artist_gender,
    artistwikidata_url AS artist_wikidata_url,
    artistulan_url AS artist_ulan_url,
    objectdate AS object_date,
    objectbegindate AS object_begin_date,
    objectenddate AS object_end_date,
    medium,
    dimensions,
    creditline AS credit_line,
    geographytype AS geography_type,
    city,
    state,
    county,
    country,
    region,
    subregion,
    locale,
    locus,
    excavation,
    river,
    classification,
    rightsandreproduction AS rights_and_reproduction,
    linkresource AS link_resource,
    metadatadate AS metadata_date,
    repository,
    objecturl AS object_url,
    nullif(CAST(json_normalize(TRY_CAST(tags AS JSON)) AS VARCHAR), 'null') AS tags,
    objectwikidata_url AS object_wikidata_url,
    istimelinework AS is_timeline_work,
    gallerynumber AS gallery_number
FROM raw_objects
