WITH runs AS (
    SELECT run_id, suite_id, stage_no, doc,
        doc->>'name' AS name,
        coalesce(doc->>'error', '') = '' AS successful,
        coalesce(CASE WHEN json_type(doc, 'wall_time_seconds') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                      THEN TRY_CAST(doc->>'wall_time_seconds' AS DOUBLE) END, 0) AS wall_time_seconds
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END::JSON AS doc FROM run_records)
    WHERE json_type(doc, 'name') = 'VARCHAR'
)
SELECT run_id, suite_id, name,
    coalesce(sum(wall_time_seconds) OVER (suite ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_offset,
    sum(wall_time_seconds) OVER suite AS end_offset
FROM runs
WHERE successful
WINDOW suite AS (PARTITION BY suite_id ORDER BY stage_no, run_id)
