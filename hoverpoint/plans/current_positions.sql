-- The slots after the last batch.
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
numbered AS (
    SELECT batch_id, lon, lat,
           row_number() OVER (PARTITION BY batch_id ORDER BY "partition", "offset") AS n
    FROM points WHERE valid
),
writes AS (
    SELECT batch_id, CAST(greatest(n % 121, 1) AS INTEGER) AS slot, arg_max(lon, n) AS lon, arg_max(lat, n) AS lat
    FROM numbered GROUP BY batch_id, greatest(n % 121, 1)
),
batches AS (SELECT DISTINCT batch_id FROM numbered),
versions AS (
    SELECT b.batch_id, w.slot, w.lon, w.lat, w.batch_id AS src_batch,
           row_number() OVER (PARTITION BY b.batch_id, w.slot ORDER BY w.batch_id DESC) AS rk
    FROM batches b JOIN writes w ON w.batch_id <= b.batch_id
)
SELECT slot, lon, lat FROM versions WHERE rk = 1 AND batch_id = (SELECT max(batch_id) FROM batches)
