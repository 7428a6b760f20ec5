WITH hits AS (
    SELECT DISTINCT ON (hit_id) *, CAST(hit_at AS DATE) AS hit_day FROM page_hits
), years AS (
    SELECT year(hit_day) AS y FROM hits UNION SELECT year(hit_day) - 1 FROM hits
), fiscal_years AS (
    -- The Saturday nearest to 31 January is the last one up to 3 February.
    SELECT
        CAST(y AS INTEGER) AS fiscal_year_number,
        make_date(y, 2, 3) - CAST(dayofweek(make_date(y, 2, 4)) AS INTEGER) + 1 AS first_day,
        make_date(y + 1, 2, 3) - CAST(dayofweek(make_date(y + 1, 2, 4)) AS INTEGER) AS last_day
    FROM years
), periods (fiscal_period_number, first_week, last_week) AS (
    VALUES
        (1, 1, 4), (2, 5, 9), (3, 10, 13), (4, 14, 17), (5, 18, 22), (6, 23, 26),
        (7, 27, 30), (8, 31, 35), (9, 36, 39), (10, 40, 43), (11, 44, 48), (12, 49, 53)
)
SELECT
    fiscal_year_number,
    fiscal_period_number,
    first_day + 7 * (first_week - 1) AS period_start,
    count(*) AS hits,
    count(DISTINCT visitor_id) AS visitors,
    CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS total_bytes
FROM hits
JOIN fiscal_years ON hit_day BETWEEN first_day AND last_day
JOIN periods ON (hit_day - first_day) // 7 + 1 BETWEEN first_week AND last_week
GROUP BY ALL
