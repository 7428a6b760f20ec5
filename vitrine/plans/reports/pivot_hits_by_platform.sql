SELECT
    object_id,
    count(*) FILTER (WHERE platform = 'web') AS hits_web,
    count(*) FILTER (WHERE platform = 'android') AS hits_android,
    count(*) FILTER (WHERE platform = 'ios') AS hits_ios,
    count(*) FILTER (WHERE platform = 'kiosk') AS hits_kiosk,
    count(*) FILTER (WHERE platform <> 'web') AS hits_not_web,
    CAST(coalesce(sum(total_bytes) FILTER (WHERE platform = 'web'), 0) AS BIGINT) AS web_bytes,
    CAST(coalesce(sum(total_bytes) FILTER (WHERE platform = 'kiosk'), 0) AS BIGINT) AS kiosk_bytes,
    count(DISTINCT visitor_id) FILTER (WHERE platform = 'web') AS web_visitors
FROM page_hits
GROUP BY object_id
