-- One row per topic position: capture time from an 8-byte big-endian key, and the payload.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records),
k AS (
  SELECT *, coalesce(octet_length(key) = 8, false) AS key_ok,
         CASE WHEN octet_length(key) = 8 THEN CAST(('0x' || hex(key)) AS UBIGINT) END AS u
  FROM r)
SELECT topic, "partition", "offset", camera_id,
       CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS ts_ms,
       key_ok, value AS payload
FROM k
