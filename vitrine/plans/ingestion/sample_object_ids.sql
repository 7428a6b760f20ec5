SELECT CAST(row_number() OVER (ORDER BY list_position) AS INTEGER) AS sample_no, list_position, object_id
FROM object_listing
QUALIFY sample_no <= 5000
