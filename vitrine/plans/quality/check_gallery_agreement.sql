WITH stated AS (
    SELECT objectid AS object_id, gallerynumber AS gallery_number
    FROM raw_objects
    WHERE objectid IS NOT NULL AND gallerynumber <> ''
), placed AS (
    SELECT object_id, gallery_number
    FROM gallery_placements
    WHERE valid_from <= DATE '2024-03-01' AND coalesce(valid_to, DATE 'infinity') > DATE '2024-03-01'
)
SELECT *, 'raw_objects' AS only_in FROM (FROM stated EXCEPT FROM placed)
UNION ALL
SELECT *, 'gallery_placements' FROM (FROM placed EXCEPT FROM stated)
