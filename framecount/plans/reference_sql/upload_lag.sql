-- Upload lag after the capture time in the file name, per camera, with the lower median.
WITH f AS (SELECT path, modificationTime, regexp_extract(path, '[^/]*$') AS name FROM archive_files),
p AS (
  SELECT modificationTime,
         CASE WHEN starts_with(name, 'cm') AND regexp_full_match(substr(name, 3, 13), '[0-9]{13}')
              THEN CAST(substr(name, 3, 13) AS BIGINT) END AS camera_id,
         CASE WHEN regexp_full_match(substr(name, 17, 14), '[0-9]{14}')
              THEN try_strptime(substr(name, 17, 14), '%Y%m%d%H%M%S') END AS wall
  FROM f),
z AS (SELECT *, timezone('Europe/Berlin', wall) AS cand FROM p),
t AS (
  SELECT camera_id,
         epoch_us(modificationTime) // 1000
           - epoch_ms(CASE WHEN timezone('Europe/Berlin', cand - INTERVAL 1 HOUR) = wall
                           THEN cand - INTERVAL 1 HOUR ELSE cand END) AS lag_ms
  FROM z WHERE camera_id IS NOT NULL AND wall IS NOT NULL)
SELECT camera_id, count(*) AS files, count(*) FILTER (WHERE lag_ms < 0) AS negative,
       min(lag_ms) AS min_lag_ms, quantile_disc(lag_ms, 0.5) AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM t GROUP BY camera_id
