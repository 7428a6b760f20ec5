WITH numbers AS (
    SELECT object_id, sequence_no, lag(sequence_no) OVER (PARTITION BY object_id ORDER BY sequence_no) AS previous
    FROM gallery_placements
    WHERE sequence_no IS NOT NULL
), days AS (
    SELECT hit_day, lag(hit_day) OVER (ORDER BY hit_day) AS previous
    FROM (SELECT DISTINCT CAST(hit_at AS DATE) AS hit_day FROM page_hits WHERE hit_at IS NOT NULL)
)
SELECT
    'sequence_no' AS check_name,
    object_id,
    CAST(sequence_no AS VARCHAR) AS checked_value,
    CAST(previous AS VARCHAR) AS previous_value
FROM numbers WHERE CAST(sequence_no AS BIGINT) - previous <> 1
UNION ALL
SELECT 'hit_day', NULL, CAST(hit_day AS VARCHAR), CAST(previous AS VARCHAR)
FROM days WHERE hit_day - previous <> 1
