SELECT
    CAST(hit_at AS DATE) AS hit_day,
    platform,
    count(*) AS hits,
    count(*) FILTER (WHERE epoch_ms(received_ms) > hit_at + INTERVAL 24 HOURS) AS late_hits,
    CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS total_bytes
FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
WHERE epoch_ms(received_ms) >= hit_at
GROUP BY ALL
