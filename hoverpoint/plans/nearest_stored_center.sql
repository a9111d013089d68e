-- Each valid point with the nearest stored center of its hour.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(lon), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lon) AS DOUBLE) END AS x,
           CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS y,
           CASE WHEN regexp_matches(trim(time_hour), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(time_hour) AS DOUBLE)) AS BIGINT) END AS e
    FROM signal_history
    WHERE NOT coalesce(rec_id = 'rec_id' AND device_key = 'device_key' AND lat = 'lat' AND lon = 'lon' AND time_hour = 'time_hour' AND rssi = 'rssi' AND cell_id = 'cell_id' AND note = 'note', false)
),valid AS (
    SELECT rec_id, x AS lon, y AS lat, e AS epoch,
           CAST(((e % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
           TRY_CAST(trim(rec_id) AS BIGINT) AS rid, device_key, rssi
    FROM typed
    WHERE isfinite(x) AND isfinite(y) AND e IS NOT NULL
),
numbered AS (SELECT *, row_number() OVER () AS pos FROM valid),
stored AS (
    SELECT CAST(hour AS INTEGER) AS hour, center_id, CAST(lon AS DOUBLE) AS clon, CAST(lat AS DOUBLE) AS clat
    FROM batch_centers WHERE lon IS NOT NULL AND lat IS NOT NULL
),
dist AS (
    SELECT v.rec_id, v.hour, s.center_id,
           (v.lon - s.clon) * (v.lon - s.clon) + (v.lat - s.clat) * (v.lat - s.clat) AS dist2,
           row_number() OVER (PARTITION BY v.pos
                              ORDER BY (v.lon - s.clon) * (v.lon - s.clon) + (v.lat - s.clat) * (v.lat - s.clat), s.center_id) AS rk
    FROM numbered v JOIN stored s ON v.hour = s.hour
)
SELECT rec_id, hour, center_id, dist2 FROM dist WHERE rk = 1
