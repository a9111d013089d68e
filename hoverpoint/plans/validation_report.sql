-- Accepted and rejected history rows and message records, by reason.
WITH typed AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(lon), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lon) AS DOUBLE) END AS x,
           CASE WHEN regexp_matches(trim(lat), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trim(lat) AS DOUBLE) END AS y,
           CASE WHEN regexp_matches(trim(time_hour), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(trunc(TRY_CAST(trim(time_hour) AS DOUBLE)) AS BIGINT) END AS e
    FROM signal_history
    
),
hist AS (
    SELECT CASE WHEN coalesce(rec_id = 'rec_id' AND device_key = 'device_key' AND lat = 'lat' AND lon = 'lon' AND time_hour = 'time_hour' AND rssi = 'rssi' AND cell_id = 'cell_id' AND note = 'note', false) THEN 'header'
                WHEN NOT coalesce(isfinite(x) AND isfinite(y), false) THEN 'bad_position'
                WHEN e IS NULL THEN 'bad_time' ELSE 'ok' END AS reason
    FROM typed
),
copies AS (
    SELECT "partition", "offset", count(*) AS c, any_value(CAST(value AS VARCHAR)) AS text
    FROM position_messages WHERE topic = 'signal-positions' GROUP BY "partition", "offset"
),
firsts AS (
    SELECT CASE WHEN coalesce(isfinite(CASE WHEN regexp_matches(trim(string_split(text, ',')[1]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR lower(trim(string_split(text, ',')[1])) IN ('nan','+nan','-nan','inf','+inf','-inf','infinity','+infinity','-infinity') THEN TRY_CAST(trim(string_split(text, ',')[1]) AS DOUBLE) END)
                             AND isfinite(CASE WHEN regexp_matches(trim(string_split(text, ',')[2]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR lower(trim(string_split(text, ',')[2])) IN ('nan','+nan','-nan','inf','+inf','-inf','infinity','+infinity','-infinity') THEN TRY_CAST(trim(string_split(text, ',')[2]) AS DOUBLE) END), false)
                THEN 'ok' ELSE 'bad_value' END AS reason
    FROM copies
),
counts AS (
    SELECT 'history' AS source, reason, count(*) AS n FROM hist GROUP BY reason
    UNION ALL SELECT 'messages', 'other_topic', count(*) FROM position_messages WHERE topic IS DISTINCT FROM 'signal-positions'
    UNION ALL SELECT 'messages', 'redelivered', sum(c - 1) FROM copies
    UNION ALL SELECT 'messages', reason, count(*) FROM firsts GROUP BY reason
)
SELECT source, reason, CAST(n AS BIGINT) AS n FROM counts WHERE n > 0
