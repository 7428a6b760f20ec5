WITH records AS (
    SELECT file_id, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
    FROM valuation_files
), split AS (
    SELECT
        file_id,
        [
            nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)
        ] AS fields
    FROM records
)
SELECT
    file_id,
    TRY_CAST(fields[1] AS BIGINT) AS object_id,
    fields[2] AS gallery_number,
    TRY_CAST(fields[3] AS DATE) AS valued_on,
    TRY_CAST(fields[4] AS DECIMAL(14, 2)) AS insured_value,
    lower(fields[5]) = 'true' AS on_loan,
    fields[6] AS note
FROM split
WHERE len(fields) = 6
    AND (fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?\d+') AND object_id IS NOT NULL))
    AND (fields[3] IS NULL OR (regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') AND valued_on IS NOT NULL))
    AND (fields[4] IS NULL OR regexp_full_match(fields[4], '[+-]?(\d{1,12}(\.\d{0,2})?|\.\d{1,2})'))
    AND (fields[5] IS NULL OR lower(fields[5]) IN ('true', 'false'))
