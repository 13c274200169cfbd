-- Camera and capture time of every archive file from its name: characters 2..14 (cm + 13 digits)
-- and 16..29 (yyyyMMddHHmmss, Europe/Berlin wall time; a skipped time keeps the earlier offset,
-- a repeated time takes the earlier instant).
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM archive_files),
p AS (
  SELECT path, name,
         CASE WHEN starts_with(name, 'cm') AND regexp_full_match(substr(name, 3, 13), '[0-9]{13}')
              THEN CAST(substr(name, 3, 13) AS BIGINT) END AS camera_id,
         CASE WHEN regexp_full_match(substr(name, 17, 14), '[0-9]{14}')
              THEN try_strptime(substr(name, 17, 14), '%Y%m%d%H%M%S') END AS wall
  FROM f),
z AS (SELECT *, timezone('Europe/Berlin', wall) AS cand FROM p)
SELECT path, name, camera_id,
       epoch_ms(CASE WHEN timezone('Europe/Berlin', cand - INTERVAL 1 HOUR) = wall
                     THEN cand - INTERVAL 1 HOUR ELSE cand END) AS ts_ms
FROM z
