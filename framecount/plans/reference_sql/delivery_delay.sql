-- Delivery delay per camera from key time to broker time, with the lower median.
WITH r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records),
k AS (SELECT camera_id, "timestamp", CAST(('0x' || hex(key)) AS UBIGINT) AS u FROM r WHERE octet_length(key) = 8),
d AS (
  SELECT camera_id,
         epoch_us("timestamp") // 1000
           - CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS delay_ms
  FROM k)
SELECT camera_id, count(*) AS keyed_records, count(*) FILTER (WHERE delay_ms > 300000) AS late_records,
       min(delay_ms) AS min_delay_ms, quantile_disc(delay_ms, 0.5) AS median_delay_ms, max(delay_ms) AS max_delay_ms
FROM d GROUP BY camera_id
