WITH runs AS (
    SELECT run_id, suite_id, stage_no, doc,
        doc->>'name' AS name,
        coalesce(doc->>'error', '') = '' AS successful,
        coalesce(CASE WHEN json_type(doc, 'row_count') IN ('BIGINT', 'UBIGINT')
                      THEN TRY_CAST(doc->>'row_count' AS BIGINT) END, 0) AS row_count
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END::JSON AS doc FROM run_records)
    WHERE json_type(doc, 'name') = 'VARCHAR'
),
loads AS (
    SELECT run_id, arg_max(total_rows, batch_no) AS total_rows,
        coalesce(sum(batch_rows) FILTER (NOT failed), 0)::BIGINT AS rows_loaded, bool_or(failed) AS failed,
        coalesce(list(batch_no) FILTER (NOT failed), []) AS committed
    FROM (SELECT DISTINCT * FROM load_batches)
    GROUP BY run_id
)
SELECT run_id, total_rows, rows_loaded,
    CASE WHEN failed THEN 'error' WHEN rows_loaded = total_rows THEN 'complete' ELSE 'incomplete' END AS status,
    CASE WHEN status <> 'complete'
         THEN list_min([n FOR n IN range(1, len(committed) + 2) IF NOT list_contains(committed, n)])
             END AS resume_batch,
    row_count AS recorded_rows, row_count = rows_loaded AS record_agrees
FROM loads
LEFT JOIN runs USING (run_id)
