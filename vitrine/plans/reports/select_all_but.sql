SELECT COLUMNS(* EXCLUDE (metadatadate, isonview)) AS "prod_\0"
FROM prod_objects
