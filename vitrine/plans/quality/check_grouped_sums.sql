WITH sums AS (
    SELECT
        CAST(epoch_ms(received_ms) AS DATE) AS received_on,
        platform,
        CAST(sum(html_bytes) AS BIGINT) AS html,
        CAST(sum(image_bytes) AS BIGINT) AS images,
        html + images + CAST(sum(script_bytes) AS BIGINT) AS parts,
        CAST(sum(total_bytes) AS BIGINT) AS whole
    FROM page_hits
    GROUP BY received_on, platform
)
SELECT 'sums_equal' AS check_name, received_on, platform, parts AS left_value, whole AS right_value
FROM sums WHERE parts <> whole
UNION ALL
SELECT 'images_dominate', received_on, platform, images, 7 * html
FROM sums WHERE images < 7 * html
