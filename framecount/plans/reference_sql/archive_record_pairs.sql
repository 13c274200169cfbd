-- Archive files and stream records of the same camera captured within 30 seconds of each other.
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM archive_files),
p AS (
  SELECT path,
         CASE WHEN starts_with(name, 'cm') AND regexp_full_match(substr(name, 3, 13), '[0-9]{13}')
              THEN CAST(substr(name, 3, 13) AS BIGINT) END AS camera_id,
         CASE WHEN regexp_full_match(substr(name, 17, 14), '[0-9]{14}')
              THEN try_strptime(substr(name, 17, 14), '%Y%m%d%H%M%S') END AS wall
  FROM f),
z AS (SELECT *, timezone('Europe/Berlin', wall) AS cand FROM p),
a AS (
  SELECT path, camera_id,
         epoch_ms(CASE WHEN timezone('Europe/Berlin', cand - INTERVAL 1 HOUR) = wall
                       THEN cand - INTERVAL 1 HOUR ELSE cand END) AS archive_ts_ms
  FROM z WHERE camera_id IS NOT NULL AND wall IS NOT NULL),
r AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records),
k AS (
  SELECT topic, "partition", "offset", camera_id, CAST(('0x' || hex(key)) AS UBIGINT) AS u
  FROM r WHERE camera_id IS NOT NULL AND octet_length(key) = 8),
s AS (
  SELECT topic, "partition", "offset", camera_id,
         CAST(CASE WHEN u >= 9223372036854775808 THEN CAST(u AS HUGEINT) - 18446744073709551616 ELSE u END AS BIGINT) AS record_ts_ms
  FROM k)
SELECT a.path, a.camera_id, a.archive_ts_ms, s.topic, s."partition", s."offset", s.record_ts_ms,
       s.record_ts_ms - a.archive_ts_ms AS diff_ms
FROM a JOIN s ON a.camera_id = s.camera_id AND abs(s.record_ts_ms - a.archive_ts_ms) <= 30000
