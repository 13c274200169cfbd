-- Non-empty archive files sharing byte-identical content.
SELECT sha256(content) AS digest, count(*) AS files, list_sort(list(path)) AS paths,
       count(DISTINCT regexp_extract(path, '[^/]*$')) AS names
FROM archive_files WHERE octet_length(content) > 0
GROUP BY 1 HAVING count(*) >= 2
