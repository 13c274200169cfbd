-- Frames per camera and UTC hour against a one-frame-a-minute cadence.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records),
k AS (
  SELECT camera_id, CAST(('0x' || hex(key)) AS UBIGINT) AS u
  FROM r WHERE octet_length(key) = 8 AND camera_id IS NOT NULL),
t AS (SELECT camera_id, CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS ts_ms FROM k)
SELECT camera_id, make_timestamp((ts_ms - (ts_ms % 3600000 + 3600000) % 3600000) * 1000) AS hour_start,
       count(*) AS records, count(DISTINCT ts_ms) AS distinct_times, count(DISTINCT ts_ms) < 60 AS below_cadence
FROM t GROUP BY ALL
