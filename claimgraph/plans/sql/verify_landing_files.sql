SELECT file_path, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
    CASE WHEN file_bytes IS NULL THEN 'missing'
         WHEN pinned_sha256 IS NULL THEN 'unlisted'
         WHEN sha256(file_bytes) = pinned_sha256 THEN 'ok'
         ELSE 'mismatch' END AS status
FROM landing_files
FULL JOIN file_manifest USING (file_path)
