SELECT
    hit_id,
    CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN
        2 * 3961 * asin(least(1, sqrt(
            pow(sin(radians(latitude - 45) / 2), 2)
            + cos(radians(latitude)) * cos(radians(45)) * pow(sin(radians(longitude + 30) / 2), 2)
        )))
    END AS miles,
    miles * 1.60934 AS km
FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
