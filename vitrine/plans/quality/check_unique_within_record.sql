WITH counted AS (
    SELECT
        objectid,
        [place FOR place IN [city, state, country] IF place <> ''] AS places,
        CAST(list_unique(places) AS INTEGER) AS distinct_values
    FROM raw_objects
)
SELECT 'all_values_are_missing' AS check_name, objectid, distinct_values
FROM counted WHERE distinct_values < 3 AND len(places) > 0
UNION ALL
SELECT 'any_value_is_missing', objectid, distinct_values
FROM counted WHERE distinct_values < 3 AND len(places) = 3
