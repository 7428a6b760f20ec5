SELECT
    CAST(n AS INTEGER) AS year_number,
    (SELECT count(*) FROM raw_objects WHERE n BETWEEN objectbegindate AND objectenddate) AS covering,
    (SELECT count(*) FROM raw_objects WHERE n = objectbegindate) AS begun
FROM generate_series(1, 2024) AS years (n)
