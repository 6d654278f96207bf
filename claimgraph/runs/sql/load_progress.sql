WITH replayed AS (
    SELECT *,
        sum(CASE WHEN failed THEN 0 ELSE batch_rows END) OVER so_far::BIGINT AS rows_loaded,
        sum(coalesce(batch_seconds, 0)::VARCHAR::DECIMAL(27, 15)) OVER so_far AS elapsed
    FROM (SELECT DISTINCT * FROM load_batches)
    WINDOW so_far AS (PARTITION BY run_id ORDER BY batch_no)
)
SELECT run_id, batch_no, rows_loaded, total_rows, round_even((elapsed * 10)::DOUBLE, 0) / 10 AS elapsed_seconds,
    CASE WHEN elapsed > 0 THEN round_even(rows_loaded / elapsed::DOUBLE, 0) ELSE 0 END::BIGINT AS rows_per_second,
    CASE WHEN total_rows > 0 THEN round_even(10000 * rows_loaded / total_rows, 0) / 100 ELSE 0 END AS pct_complete,
    CASE WHEN failed THEN 'error' WHEN rows_loaded >= total_rows THEN 'complete' ELSE 'running' END AS status
FROM replayed
