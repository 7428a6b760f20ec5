SELECT objectid, accessionnumber, field_name, field_value
FROM (SELECT objectid, CAST(COLUMNS(* EXCLUDE (objectid, title, metadatadate)) AS VARCHAR) FROM prod_objects)
UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(* EXCLUDE (objectid, accessionnumber))))
