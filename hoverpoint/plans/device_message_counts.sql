-- Records per sending device with first and last send time.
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
)
SELECT device_key, count(*) AS n_records, count(*) FILTER (WHERE valid) AS n_valid,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM points GROUP BY device_key
