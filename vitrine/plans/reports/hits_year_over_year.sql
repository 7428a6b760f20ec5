WITH visits AS (
    SELECT DISTINCT hit_id, CAST(hit_at AS DATE) AS hit_day FROM page_hits
), figures AS (
    SELECT
        date_day,
        (SELECT count(*) FROM visits WHERE hit_day = date_day) AS hits,
        (SELECT count(*) FROM visits WHERE hit_day = date_day - 364) AS hits_364_days_before,
        (SELECT count(*) FROM visits WHERE hit_day = date_day - INTERVAL 1 YEAR) AS hits_year_before,
        (SELECT count(*) FROM visits WHERE yearweek(hit_day + 1) = yearweek(date_day + 1)) AS week_hits,
        (SELECT count(*) FROM visits WHERE yearweek(hit_day) = yearweek(date_day)) AS iso_week_hits
    FROM (SELECT CAST(unnest(range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY)) AS DATE) AS date_day)
)
SELECT
    date_day,
    hits,
    hits_364_days_before,
    hits_year_before,
    hits / nullif(hits_364_days_before, 0) AS year_over_year,
    week_hits,
    iso_week_hits
FROM figures
