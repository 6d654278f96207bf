WITH runs AS (
    SELECT run_id, suite_id, stage_no, doc,
        doc->>'name' AS name,
        coalesce(doc->>'error', '') = '' AS successful,
        coalesce(CASE WHEN json_type(doc, 'wall_time_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'wall_time_seconds' AS DOUBLE) END, 0) AS wall_time_seconds,
        coalesce(CASE WHEN json_type(doc, 'disk_bytes') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc->>'disk_bytes' AS BIGINT) END, 0) AS disk_bytes
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END::JSON AS doc FROM run_records)
    WHERE json_type(doc, 'name') = 'VARCHAR'
)
SELECT suite_id, count(*) AS systems, sum(wall_time_seconds) AS total_wall_seconds,
    sum(disk_bytes) / 1048576 AS total_disk_mb
FROM runs
WHERE successful
GROUP BY ALL
