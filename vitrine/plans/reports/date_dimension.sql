-- The 36 columns of the calendar table, in its order.
WITH days AS (
    SELECT CAST(unnest(range(earliest, latest, INTERVAL 1 DAY)) AS DATE) AS today
    FROM (SELECT min(valid_from) AS earliest, max(valid_from) AS latest FROM gallery_placements)
)
SELECT
    today AS date_day,
    today - 1 AS prior_date_day,
    today + 1 AS next_date_day,
    same_date AS prior_year_date_day,
    same_weekday AS prior_year_over_year_date_day,
    CAST(dayofweek(today) + 1 AS INTEGER) AS day_of_week,
    CAST(isodow(today) AS INTEGER) AS day_of_week_iso,
    strftime(today, '%A') AS day_of_week_name,
    strftime(today, '%a') AS day_of_week_name_short,
    CAST(day(today) AS INTEGER) AS day_of_month,
    CAST(dayofyear(today) AS INTEGER) AS day_of_year,
    today - CAST(dayofweek(today) AS INTEGER) AS week_start_date,
    week_start_date + 6 AS week_end_date,
    same_weekday - CAST(dayofweek(same_weekday) AS INTEGER) AS prior_year_week_start_date,
    prior_year_week_start_date + 6 AS prior_year_week_end_date,
    CAST(ceil(dayofyear(today) / 7) AS INTEGER) AS week_of_year,
    CAST(date_trunc('week', today) AS DATE) AS iso_week_start_date,
    iso_week_start_date + 6 AS iso_week_end_date,
    CAST(date_trunc('week', same_weekday) AS DATE) AS prior_year_iso_week_start_date,
    prior_year_iso_week_start_date + 6 AS prior_year_iso_week_end_date,
    CAST(weekofyear(today) AS INTEGER) AS iso_week_of_year,
    CAST(ceil(dayofyear(same_weekday) / 7) AS INTEGER) AS prior_year_week_of_year,
    CAST(weekofyear(same_weekday) AS INTEGER) AS prior_year_iso_week_of_year,
    CAST(month(today) AS INTEGER) AS month_of_year,
    strftime(today, '%B') AS month_name,
    strftime(today, '%b') AS month_name_short,
    CAST(date_trunc('month', today) AS DATE) AS month_start_date,
    last_day(today) AS month_end_date,
    CAST(date_trunc('month', same_date) AS DATE) AS prior_year_month_start_date,
    last_day(same_date) AS prior_year_month_end_date,
    CAST(quarter(today) AS INTEGER) AS quarter_of_year,
    CAST(date_trunc('quarter', today) AS DATE) AS quarter_start_date,
    last_day(make_date(year(today), 3 * quarter(today), 1)) AS quarter_end_date,
    CAST(year(today) AS INTEGER) AS year_number,
    make_date(year(today), 1, 1) AS year_start_date,
    make_date(year(today), 12, 31) AS year_end_date
FROM (SELECT today, today - 364 AS same_weekday, CAST(today - INTERVAL 1 YEAR AS DATE) AS same_date FROM days)
