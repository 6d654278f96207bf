WITH files AS (
    SELECT CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) ELSE '' END AS dataset,
        octet_length(file_bytes) AS size_bytes
    FROM landing_files
)
SELECT dataset, count(*) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS disk_bytes,
    disk_bytes / 1048576 AS disk_mb
FROM files
GROUP BY ROLLUP (dataset)
