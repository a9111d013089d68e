-- Decodable records with the nearest stored center of their UTC send hour.
WITH topic_records AS (
    SELECT DISTINCT ON ("partition", "offset") *
    FROM position_messages
    WHERE topic = 'signal-positions'
),
decoded AS (
    SELECT "partition", "offset", "timestamp", CAST(key AS VARCHAR) AS device_key, CAST(value AS VARCHAR) AS text,
           string_split(CAST(value AS VARCHAR), ',') AS fields
    FROM topic_records
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(trim(fields[1]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR lower(trim(fields[1])) IN ('nan','+nan','-nan','inf','+inf','-inf','infinity','+infinity','-infinity') THEN TRY_CAST(trim(fields[1]) AS DOUBLE) END AS lon,
           CASE WHEN regexp_matches(trim(fields[2]), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') OR lower(trim(fields[2])) IN ('nan','+nan','-nan','inf','+inf','-inf','infinity','+infinity','-infinity') THEN TRY_CAST(trim(fields[2]) AS DOUBLE) END AS lat
    FROM decoded
),
points AS (
    SELECT *, coalesce(isfinite(lon) AND isfinite(lat), false) AS valid,
           CAST(floor((epoch_us("timestamp") - epoch_us(TIMESTAMPTZ '2017-07-15 09:00:00+00')) / 2000000.0) AS BIGINT) AS batch_id
    FROM parsed
),
stored AS (
    SELECT CAST(hour AS INTEGER) AS hour, center_id, CAST(lon AS DOUBLE) AS clon, CAST(lat AS DOUBLE) AS clat
    FROM batch_centers WHERE lon IS NOT NULL AND lat IS NOT NULL
),
hours AS (
    SELECT *, CAST(((CAST(floor(epoch_us("timestamp") / 1000000) AS BIGINT) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour
    FROM points WHERE valid
),
dist AS (
    SELECT p."partition", p."offset", p.hour, s.center_id,
           (p.lon - s.clon) * (p.lon - s.clon) + (p.lat - s.clat) * (p.lat - s.clat) AS dist2,
           row_number() OVER (PARTITION BY p."partition", p."offset"
                              ORDER BY (p.lon - s.clon) * (p.lon - s.clon) + (p.lat - s.clat) * (p.lat - s.clat), s.center_id) AS rk
    FROM hours p JOIN stored s ON p.hour = s.hour
)
SELECT "partition", "offset", hour, center_id, dist2 FROM dist WHERE rk = 1
