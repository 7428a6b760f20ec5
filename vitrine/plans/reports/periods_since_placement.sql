SELECT
    placement_id,
    CAST(today - valid_from AS INTEGER) AS days_since,
    CAST(datediff('day', date_trunc('week', valid_from), date_trunc('week', today)) // 7 AS INTEGER) AS weeks_since,
    CAST(datediff('month', valid_from, today) AS INTEGER) AS months_since,
    CAST(datediff('quarter', valid_from, today) AS INTEGER) AS quarters_since,
    CAST(datediff('year', valid_from, today) AS INTEGER) AS years_since,
    CAST(datediff('month', valid_from, valid_to) AS INTEGER) AS months_spanned
FROM (SELECT *, DATE '2024-03-01' AS today FROM gallery_placements)
