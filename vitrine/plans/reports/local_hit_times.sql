SELECT
    hit_id,
    epoch_ms(received_ms) AS received_at,
    hit_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS local_at,
    hit_at AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Tokyo' AS tokyo_at,
    CAST(epoch(date_trunc('second', hit_at)) AS BIGINT) AS epoch_seconds,
    CAST(CAST(hit_at + INTERVAL 12 HOURS AS DATE) AS TIMESTAMP) AS nearest_day
FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
