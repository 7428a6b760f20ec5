WITH bare AS (
    SELECT
        *,
        replace(replace(url, 'http://', ''), 'https://', '') AS web_url,
        [
            string_split_regex(
                replace(replace(replace(link, 'android-app://', ''), 'http://', ''), 'https://', ''), '[/?]'
            )
            FOR link IN [url, referrer]
        ] AS pieces
    FROM (SELECT DISTINCT ON (hit_id) * FROM page_hits)
)
SELECT
    hit_id,
    pieces[1][1] AS url_host,
    CASE
        WHEN contains(web_url, '/') THEN split_part(web_url[strpos(web_url, '/') + 1:], '?', 1)
        WHEN contains(web_url, '?') THEN ''
        ELSE web_url
    END AS url_path,
    nullif(regexp_extract(url, '(?s)utm_source=(.*?)(&|utm_source=|$)', 1), '') AS utm_source,
    nullif(regexp_extract(url, '(?s)utm_medium=(.*?)(&|utm_medium=|$)', 1), '') AS utm_medium,
    pieces[2][1] AS referrer_host
FROM bare
