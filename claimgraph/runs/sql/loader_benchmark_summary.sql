WITH runs AS (
    SELECT run_id, suite_id, stage_no, doc,
        doc->>'name' AS name,
        coalesce(doc->>'error', '') = '' AS successful,
        coalesce(CASE WHEN json_type(doc, 'wall_time_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'wall_time_seconds' AS DOUBLE) END, 0) AS wall_time_seconds,
        coalesce(CASE WHEN json_type(doc, 'disk_bytes') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc->>'disk_bytes' AS BIGINT) END, 0) AS disk_bytes,
        coalesce(CASE WHEN json_type(doc, 'row_count') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc->>'row_count' AS BIGINT) END, 0) AS row_count
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END::JSON AS doc FROM run_records)
    WHERE json_type(doc, 'name') = 'VARCHAR'
),
loaders AS (
    SELECT name, count(*) AS runs, count(*) FILTER (NOT successful) AS failures,
        median(wall_time_seconds) FILTER (successful) AS median_wall_seconds,
        sum(wall_time_seconds) FILTER (successful) AS wall,
        sum(row_count) FILTER (successful) AS loaded,
        sum(disk_bytes) FILTER (successful) AS disk
    FROM runs
    GROUP BY ALL
)
SELECT name, runs, failures, median_wall_seconds,
    CASE WHEN loaded > 0 AND wall > 0 THEN loaded / wall ELSE 0 END AS rows_per_second,
    CASE WHEN disk > 0 AND loaded > 0 THEN disk / loaded ELSE 0 END AS bytes_per_row
FROM loaders
