WITH hits AS (
    SELECT
        *,
        CAST(hit_at AS DATE) - CAST(dayofweek(hit_at) AS INTEGER) AS week_start,
        regexp_extract(url, '(?s)utm_source=(.*?)(&|utm_source=|$)', 1) AS utm_source,
        (SELECT min(raw_objects.department) FROM raw_objects WHERE objectid = object_id) AS department
    FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
)
SELECT
    week_start,
    utm_source,
    department,
    count(*) AS hits,
    count(DISTINCT visitor_id) AS visitors,
    avg(dwell_seconds) FILTER (WHERE dwell_seconds > 0) AS mean_dwell
FROM hits
WHERE hit_at IS NOT NULL AND utm_source <> ''
GROUP BY ALL
