-- The record dump with each topic position once.
SELECT DISTINCT ON (topic, "partition", "offset") * FROM frame_records
