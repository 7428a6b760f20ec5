WITH split AS (
    SELECT
        objectid,
        regexp_extract_all(dimensions, '[0-9]+(\.[0-9]+)?') AS numbers,
        string_split_regex(dimensions, '[0-9]+(\.[0-9]+)?') AS around_numbers,
        string_split_regex(dimensions[5:], '(?i)frame|mount') AS around_frames
    FROM raw_objects
)
SELECT
    objectid,
    CAST(IF(len(numbers) > 0, length(around_numbers[1]) + 1, 0) AS INTEGER) AS first_number,
    CAST(IF(len(numbers) > 1, length(around_numbers[1] || numbers[1] || around_numbers[2]) + 1, 0) AS INTEGER)
        AS second_number,
    CAST(IF(len(around_frames) > 1, length(around_frames[1]) + 5, 0) AS INTEGER) AS later_frame
FROM split
