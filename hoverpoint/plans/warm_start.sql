-- Starting state for hours 9, 19 and 20: stored centers at weight 1, else the default set.
WITH stored AS (
    SELECT CAST(hour AS INTEGER) AS hour, center_id, CAST(lon AS DOUBLE) AS clon, CAST(lat AS DOUBLE) AS clat
    FROM batch_centers WHERE lon IS NOT NULL AND lat IS NOT NULL
),
wanted AS (SELECT unnest([9, 19, 20]) AS hour),
from_batch AS (
    SELECT s.hour, s.center_id, s.clon AS lon, s.clat AS lat, 1.0 AS weight, 'batch' AS source
    FROM stored s JOIN wanted w ON s.hour = w.hour
),
missing AS (SELECT hour FROM wanted WHERE hour NOT IN (SELECT hour FROM from_batch))
SELECT * FROM from_batch
UNION ALL
SELECT m.hour, c.center_id, c.lon, c.lat, c.weight, 'fallback'
FROM missing m, start_centers c WHERE c.set_name = 'default'
