SELECT
    month_start,
    count(placement_id) AS placements,
    count(DISTINCT object_id) AS objects_on_view,
    count(DISTINCT gallery_number) AS galleries
FROM (SELECT CAST(unnest(range(DATE '2015-01-01', DATE '2024-07-01', INTERVAL 1 MONTH)) AS DATE) AS month_start)
LEFT JOIN gallery_placements ON valid_from <= month_start AND coalesce(valid_to, DATE 'infinity') > month_start
GROUP BY month_start
