-- Non-header history rows that cannot be used, with the reason.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(lon), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lon) AS DOUBLE) END AS x,
           CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS y,
           CASE WHEN regexp_matches(trim(time_hour), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(time_hour) AS DOUBLE)) AS BIGINT) END AS e
    FROM signal_history
    WHERE NOT coalesce(rec_id = 'rec_id' AND device_key = 'device_key' AND lat = 'lat' AND lon = 'lon' AND time_hour = 'time_hour' AND rssi = 'rssi' AND cell_id = 'cell_id' AND note = 'note', false)
)
SELECT rec_id, lon, lat, time_hour,
       CASE WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'bad_position' ELSE 'bad_time' END AS reason
FROM typed
WHERE NOT coalesce(isfinite(x) AND isfinite(y), false) OR e IS NULL
