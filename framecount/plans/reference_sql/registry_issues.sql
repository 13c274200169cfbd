-- Registry rows that would break fetching or time handling, one row per issue.
WITH shared AS (SELECT url FROM cameras GROUP BY url HAVING count(*) > 1)
SELECT camera_id, 'shared_url' AS issue FROM cameras WHERE url IN (SELECT url FROM shared)
UNION ALL SELECT camera_id, 'no_tz' FROM cameras WHERE tz IS NULL
UNION ALL SELECT camera_id, 'no_position' FROM cameras
  WHERE latitude IS NULL OR longitude IS NULL OR (latitude = 0.0 AND longitude = 0.0)
UNION ALL SELECT camera_id, 'retired_enabled' FROM cameras WHERE retired_at IS NOT NULL AND enabled
UNION ALL SELECT camera_id, 'no_enabled' FROM cameras WHERE enabled IS NULL
