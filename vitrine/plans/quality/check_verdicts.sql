WITH a AS (
    SELECT objectid, title FROM raw_objects
), b AS (
    SELECT objectid, title FROM prod_objects
), differences AS (
    SELECT (SELECT count(*) FROM (FROM a EXCEPT FROM b)) AS x, (SELECT count(*) FROM (FROM b EXCEPT FROM a)) AS y
), departments AS (
    SELECT prod_rows - raw_rows AS excess
    FROM (SELECT department, count(*) AS raw_rows FROM raw_objects GROUP BY department)
    JOIN (SELECT department, count(*) AS prod_rows FROM prod_objects GROUP BY department) USING (department)
), tested (check_name, failures, errs, warns) AS (
    SELECT 'equality', x + y + abs(x - y) AS n, n > 1000, n > 0 FROM differences
    UNION ALL
    SELECT 'equal_rowcount', coalesce(sum(abs(excess)), 0) AS n, false, n <> 0 FROM departments
    UNION ALL
    SELECT 'fewer_rows', coalesce(sum(greatest(excess, 1)), 0) AS n, n <> 0, false FROM departments WHERE excess >= 0
    UNION ALL
    SELECT 'highlight_images', count(*) AS n, n > 100, n > 10 FROM raw_objects WHERE ishighlight AND primaryimage = ''
    UNION ALL
    SELECT 'must_fail', count(*) AS n, n < 1, false FROM raw_objects WHERE objectid IS NULL
)
SELECT
    check_name,
    CAST(failures AS BIGINT) AS failures,
    CASE WHEN errs THEN 'error' WHEN warns THEN 'warn' ELSE 'pass' END AS status
FROM tested
