-- Votes per annotated tile, majority class (null on a tie) and unanimity.
WITH l AS (SELECT DISTINCT ON (label_id) * FROM tile_labels),
v AS (SELECT path, tile_idx, cars, lower(trim(annotator)) AS who FROM l WHERE cars IN (0, 1, 2)),
c AS (SELECT path, tile_idx, cars, count(*) AS n FROM v GROUP BY ALL),
top AS (
  SELECT path, tile_idx, max(n) AS best, count(*) FILTER (WHERE n = max_n) AS n_best, min(cars) FILTER (WHERE n = max_n) AS cls
  FROM (SELECT *, max(n) OVER (PARTITION BY path, tile_idx) AS max_n FROM c) GROUP BY path, tile_idx)
SELECT v.path, v.tile_idx, count(*) AS votes, count(DISTINCT who) AS annotators,
       CASE WHEN any_value(top.n_best) = 1 THEN any_value(top.cls) END AS majority,
       count(DISTINCT cars) = 1 AS unanimous
FROM v JOIN top USING (path, tile_idx) GROUP BY v.path, v.tile_idx
