-- Payloads carried by two or more distinct records, by SHA-256 digest.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records),
v AS (
  SELECT sha256(value) AS digest, octet_length(value) AS bytes, camera_id,
         CASE WHEN octet_length(key) = 8 THEN CAST(('0x' || hex(key)) AS UBIGINT) END AS u
  FROM r WHERE octet_length(value) > 0),
t AS (SELECT *, CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS ts_ms FROM v)
SELECT digest, max(bytes) AS bytes, count(*) AS records, count(DISTINCT camera_id) AS cameras,
       min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM t GROUP BY digest HAVING count(*) >= 2
