WITH reduced AS (
    SELECT DISTINCT
        title,
        regexp_replace(regexp_replace(lower(title), '[ -]+', '_', 'g'), '[^a-z0-9_]', '', 'g') AS text
    FROM raw_objects
    WHERE title IS NOT NULL
)
SELECT title, slug, count(*) OVER (PARTITION BY slug) AS titles_with_slug
FROM (SELECT title, CASE WHEN text[1] BETWEEN '0' AND '9' THEN '_' || text ELSE text END AS slug FROM reduced)
