WITH loads AS (
    SELECT true AS is_raw, department, objectid, objectenddate FROM raw_objects
    UNION ALL
    SELECT false, department, objectid, objectenddate FROM prod_objects
), measured AS (
    SELECT
        is_raw,
        department,
        CAST(count(*) AS DOUBLE) AS row_count,
        row_count * IF(is_raw, 1, 1.0625) AS row_count_factor,
        CAST(count(DISTINCT objectid) AS DOUBLE) AS distinct_ids,
        CAST(sum(objectenddate) AS DOUBLE) AS end_year_sum
    FROM loads
    WHERE department IS NOT NULL
    GROUP BY is_raw, department
), compared AS (
    SELECT
        check_name,
        department,
        max(measure) FILTER (WHERE is_raw) AS raw_value,
        max(measure) FILTER (WHERE NOT is_raw) AS prod_value,
        abs(coalesce(raw_value, 0) - coalesce(prod_value, 0)) AS difference,
        difference / nullif(raw_value, 0) AS difference_share
    FROM measured UNPIVOT (measure FOR check_name IN (row_count, row_count_factor, distinct_ids, end_year_sum))
    GROUP BY check_name, department
)
SELECT *
FROM compared
WHERE CASE check_name
    WHEN 'row_count' THEN difference > 0
    WHEN 'row_count_factor' THEN difference_share > 0.02
    WHEN 'distinct_ids' THEN difference > 2
    WHEN 'end_year_sum' THEN difference_share > 0.05
END
