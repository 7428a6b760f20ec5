WITH years AS (
    SELECT unnest(range(earliest, latest)) AS y
    FROM (SELECT year(min(valid_from)) AS earliest, year(max(valid_from)) AS latest FROM gallery_placements)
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
), days AS (
    SELECT *, CAST(unnest(generate_series(0, last_day - first_day)) AS INTEGER) AS elapsed FROM fiscal_years
)
SELECT
    first_day + elapsed AS date_day,
    fiscal_year_number,
    first_day AS fiscal_year_start_date,
    last_day AS fiscal_year_end_date,
    first_day + elapsed // 7 * 7 AS week_start_date,
    week_start_date + 6 AS week_end_date,
    elapsed // 7 + 1 AS fiscal_week_of_year,
    fiscal_week_of_year - first_week + 1 AS fiscal_week_of_period,
    fiscal_period_number,
    (fiscal_period_number - 1) // 3 + 1 AS fiscal_quarter_number,
    (fiscal_period_number - 1) % 3 + 1 AS fiscal_period_of_quarter
FROM days JOIN periods ON elapsed // 7 + 1 BETWEEN first_week AND last_week
