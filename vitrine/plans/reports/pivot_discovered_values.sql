WITH named AS (
    SELECT
        department,
        regexp_replace(regexp_replace(lower('n_' || classification), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS name
    FROM raw_objects
), headings AS (
    SELECT list(name ORDER BY total DESC, name)
    FROM (SELECT name, count(*) AS total FROM named WHERE name IS NOT NULL GROUP BY name)
), cells AS (
    SELECT department, counts, unnest(names) AS column_name, generate_subscripts(names, 1) AS column_rank
    FROM (SELECT department, histogram(name) AS counts, (FROM headings) AS names FROM named GROUP BY department)
)
SELECT
    department,
    column_name,
    CAST(column_rank AS INTEGER) AS column_rank,
    CAST(coalesce(counts[column_name], 0) AS BIGINT) AS row_count
FROM cells
