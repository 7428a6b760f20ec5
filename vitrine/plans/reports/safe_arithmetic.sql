SELECT
    hit_id,
    coalesce(image_bytes, 0) + coalesce(script_bytes, 0) AS asset_bytes,
    asset_bytes / nullif(dwell_seconds, 0) AS bytes_per_second,
    CASE WHEN dwell_seconds > 0 THEN ln(dwell_seconds) END AS log_dwell
FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
