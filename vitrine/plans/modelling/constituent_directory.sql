WITH credits AS (
    SELECT *, person ->> 'constituentID' AS constituent_id, person ->> 'name' AS name, person ->> 'role' AS role
    FROM (SELECT *, unnest(TRY_CAST(constituents AS JSON) -> '$[*]') AS person FROM raw_objects)
    WHERE objectid IS NOT NULL AND constituent_id IS NOT NULL
), usual_names AS (
    SELECT constituent_id, name AS usual_name
    FROM credits
    WHERE name IS NOT NULL
    GROUP BY constituent_id, name
    QUALIFY row_number() OVER (PARTITION BY constituent_id ORDER BY count(DISTINCT objectid) DESC, name) = 1
)
SELECT
    constituent_id,
    usual_name,
    coalesce(string_agg(DISTINCT role, '|' ORDER BY role), '') AS roles,
    count(DISTINCT objectid) AS object_count,
    min(objectbegindate) AS first_year,
    max(objectenddate) AS last_year
FROM credits LEFT JOIN usual_names USING (constituent_id)
GROUP BY constituent_id, usual_name
