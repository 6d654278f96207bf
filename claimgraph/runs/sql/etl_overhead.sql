WITH runs AS (
    SELECT run_id, suite_id, stage_no, doc,
        doc->>'name' AS name,
        coalesce(doc->>'error', '') = '' AS successful
    FROM (SELECT *, CASE WHEN json_valid(record_json) THEN record_json END::JSON AS doc FROM run_records)
    WHERE json_type(doc, 'name') = 'VARCHAR'
),
phases AS (
    SELECT run_id, name, entry.key AS phase, TRY_CAST(entry.value AS DOUBLE) AS phase_seconds
    FROM runs, json_each(doc, '$.metadata.timings') AS entry
    WHERE json_type(doc, '$.metadata.timings') = 'OBJECT'
        AND entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND entry.key <> 'etl_overhead_seconds'
)
SELECT *,
    round(coalesce(sum(phase_seconds) FILTER (phase IN (
        'populate_providers_seconds', 'populate_procedures_seconds',
        'populate_billed_for_seconds', 'populate_referred_to_seconds'
    )) OVER (PARTITION BY run_id), 0), 3) AS etl_overhead_seconds
FROM phases
