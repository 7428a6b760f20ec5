WITH periods (period_name, period_start, length) AS (
    VALUES
        ('today', DATE '2024-02-29', INTERVAL 1 DAY),
        ('yesterday', DATE '2024-02-28', INTERVAL 1 DAY),
        ('tomorrow', DATE '2024-03-01', INTERVAL 1 DAY),
        ('7_days_ago', DATE '2024-02-22', INTERVAL 1 DAY),
        ('7_days_away', DATE '2024-03-07', INTERVAL 1 DAY),
        ('last_week', DATE '2024-02-19', INTERVAL 7 DAYS),
        ('next_week', DATE '2024-03-04', INTERVAL 7 DAYS),
        ('4_weeks_ago', DATE '2024-01-29', INTERVAL 7 DAYS),
        ('4_weeks_away', DATE '2024-03-25', INTERVAL 7 DAYS),
        ('last_month', DATE '2024-01-01', INTERVAL 1 MONTH),
        ('next_month', DATE '2024-03-01', INTERVAL 1 MONTH),
        ('12_months_ago', DATE '2023-02-01', INTERVAL 1 MONTH),
        ('3_months_away', DATE '2024-05-01', INTERVAL 1 MONTH)
), local_hits AS (
    SELECT hit_id, hit_at AT TIME ZONE 'UTC' AT TIME ZONE 'America/Los_Angeles' AS local_at FROM page_hits
)
SELECT
    period_name,
    period_start,
    CAST(month(period_start) AS INTEGER) AS month_number,
    monthname(period_start) AS month_name,
    count(DISTINCT hit_id) AS hits
FROM periods LEFT JOIN local_hits ON local_at >= period_start AND local_at < period_start + length
GROUP BY period_name, period_start
