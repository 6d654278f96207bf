WITH runs AS (
    SELECT run_id, suite_id, stage_no, doc,
        doc->>'name' AS name,
        coalesce(doc->>'error', '') = '' AS successful,
        coalesce(CASE WHEN json_type(doc, 'wall_time_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'wall_time_seconds' AS DOUBLE) END, 0) AS wall_time_seconds,
        coalesce(CASE WHEN json_type(doc, 'cpu_user_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'cpu_user_seconds' AS DOUBLE) END, 0) AS cpu_user_seconds,
        coalesce(CASE WHEN json_type(doc, 'cpu_system_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'cpu_system_seconds' AS DOUBLE) END, 0) AS cpu_system_seconds,
        coalesce(CASE WHEN json_type(doc, 'peak_memory_mb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'peak_memory_mb' AS DOUBLE) END, 0) AS peak_memory_mb,
        coalesce(CASE WHEN json_type(doc, 'disk_bytes') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc->>'disk_bytes' AS BIGINT) END, 0) AS disk_bytes,
        coalesce(CASE WHEN json_type(doc, 'row_count') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc->>'row_count' AS BIGINT) END, 0) AS row_count
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END::JSON AS doc FROM run_records)
    WHERE json_type(doc, 'name') = 'VARCHAR'
)
SELECT run_id, suite_id, stage_no, name, wall_time_seconds, cpu_user_seconds, cpu_system_seconds, peak_memory_mb,
    disk_bytes, row_count
FROM runs
WHERE successful
