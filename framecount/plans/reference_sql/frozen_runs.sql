-- Runs of a camera's consecutive records with byte-identical payloads, by capture order.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records),
k AS (
  SELECT camera_id, topic, "partition", "offset", sha256(value) AS d, CAST(('0x' || hex(key)) AS UBIGINT) AS u
  FROM r WHERE camera_id IS NOT NULL AND octet_length(key) = 8 AND octet_length(value) > 0),
t AS (SELECT *, CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS ts FROM k),
m AS (
  SELECT *, CASE WHEN lag(d) OVER w IS DISTINCT FROM d THEN 1 ELSE 0 END AS s
  FROM t WINDOW w AS (PARTITION BY camera_id ORDER BY ts, topic, "partition", "offset")),
g AS (SELECT *, sum(s) OVER (PARTITION BY camera_id ORDER BY ts, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS run FROM m)
SELECT camera_id, min(ts) AS first_ts_ms, max(ts) AS last_ts_ms, count(*) AS records, count(DISTINCT ts) AS distinct_times
FROM g GROUP BY camera_id, run HAVING count(*) >= 3 AND count(DISTINCT ts) >= 2
