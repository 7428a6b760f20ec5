SELECT
    platform,
    count(dwell_seconds) AS value_count,
    quantile_cont(dwell_seconds, 0.25) AS p25,
    quantile_cont(dwell_seconds, 0.5) AS p50,
    quantile_cont(dwell_seconds, 0.95) AS p95,
    quantile_cont(dwell_seconds, 0.99) AS p99
FROM page_hits
GROUP BY platform
