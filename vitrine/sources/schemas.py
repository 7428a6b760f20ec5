"""Schema definitions for the collection tables."""

# The top-level keys of an object record, in the order the API returns them.
# Lowercased, they are the column names of the objects table.
OBJECT_KEYS = tuple("""
    objectID isHighlight accessionNumber accessionYear isPublicDomain primaryImage primaryImageSmall
    additionalImages constituents department objectName title culture period dynasty reign portfolio
    artistRole artistPrefix artistDisplayName artistDisplayBio artistSuffix artistAlphaSort
    artistNationality artistBeginDate artistEndDate artistGender artistWikidata_URL artistULAN_URL
    objectDate objectBeginDate objectEndDate medium dimensions measurements creditLine geographyType
    city state county country region subregion locale locus excavation river classification
    rightsAndReproduction linkResource metadataDate repository objectURL tags objectWikidata_URL
    isTimelineWork GalleryNumber
    """.split())

# Keys with nested values, which are stored as JSON strings.
NESTED_KEYS = ("additionalImages", "constituents", "measurements", "tags")

OBJECT_TYPES = {
    **dict.fromkeys(OBJECT_KEYS, "STRING"),
    **dict.fromkeys(("objectID", "objectBeginDate", "objectEndDate"), "BIGINT"),
    **dict.fromkeys(("isHighlight", "isPublicDomain", "isTimelineWork"), "BOOLEAN"),
}

TABLE_SCHEMAS = {
    "object_listing": "list_position BIGINT, object_id BIGINT",
    "object_responses": """
        response_id BIGINT, object_id BIGINT, requested_at TIMESTAMP_NTZ, status_code INT, elapsed_ms INT,
        body STRING""",
    "department_responses": "response_id BIGINT, requested_at TIMESTAMP_NTZ, status_code INT, body STRING",
    "listing_responses": "response_id BIGINT, page_no BIGINT, requested_at TIMESTAMP_NTZ, status_code INT, body STRING",
    "raw_objects": ", ".join(
        f"{key.lower()} {sql_type}" for key, sql_type in OBJECT_TYPES.items()
    ),
    "raw_departments": "departmentid BIGINT, departmentname STRING",
    "prod_objects": """
        objectid BIGINT, accessionnumber STRING, accessionyear INT, ishighlight BOOLEAN, ispublicdomain BOOLEAN,
        department STRING, objectname STRING, title STRING, culture STRING, objectbegindate BIGINT,
        objectenddate BIGINT, medium STRING, classification STRING, metadatadate STRING, isonview BOOLEAN""",
    "declared_checks": """
        check_id BIGINT, column_name STRING, check_type STRING, min_value BIGINT, max_value BIGINT,
        value_list ARRAY<STRING>, pattern STRING, severity STRING, warn_above BIGINT, error_above BIGINT""",
    "suite_checks": """
        check_id BIGINT, suite STRING, table_name STRING, column_name STRING, check_type STRING,
        group_by ARRAY<STRING>, other_table STRING, other_column STRING, min_value BIGINT, max_value BIGINT,
        value_list ARRAY<STRING>, quote_values BOOLEAN, pattern STRING, severity STRING, warn_above BIGINT,
        error_above BIGINT""",
    "valuation_files": "file_id BIGINT, file_name STRING, content STRING",
    "gallery_placements": """
        placement_id BIGINT, object_id BIGINT, sequence_no INT, gallery_number STRING, valid_from DATE,
        valid_to DATE""",
    "page_hits": """
        hit_id BIGINT, object_id BIGINT, visitor_id BIGINT, hit_at TIMESTAMP_NTZ, received_ms BIGINT,
        platform STRING, url STRING, referrer STRING, latitude DOUBLE, longitude DOUBLE, dwell_seconds DOUBLE,
        html_bytes BIGINT, image_bytes BIGINT, script_bytes BIGINT, total_bytes BIGINT""",
}
