SELECT
    department,
    CASE WHEN prod_rows IS NULL THEN 'raw' WHEN raw_rows IS NULL THEN 'prod' ELSE 'both' END AS found_in,
    raw_rows,
    prod_rows,
    abs(raw_rows - prod_rows) AS diff_count,
    CASE WHEN prod_rows > raw_rows THEN prod_rows - raw_rows WHEN prod_rows = raw_rows THEN 1 ELSE 0 END
        AS row_count_delta
FROM (SELECT department, count(*) AS raw_rows FROM raw_objects GROUP BY department)
FULL JOIN (SELECT department, count(*) AS prod_rows FROM prod_objects GROUP BY department) USING (department)
