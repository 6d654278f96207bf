WITH loads AS (
    SELECT run_id, max(batch_no) AS last_batch, arg_max(total_rows, batch_no) AS total_rows,
        arg_max(logged_at, batch_no) AS logged_at,
        coalesce(sum(batch_rows) FILTER (NOT failed), 0)::BIGINT AS rows_loaded,
        sum(coalesce(batch_seconds, 0)::VARCHAR::DECIMAL(27, 15)) AS elapsed, bool_or(failed) AS failed
    FROM (SELECT DISTINCT * FROM load_batches)
    GROUP BY run_id
)
SELECT run_id, last_batch, total_rows, logged_at, rows_loaded,
    round_even((elapsed * 10)::DOUBLE, 0) / 10 AS elapsed_seconds,
    CASE WHEN total_rows > 0 THEN round_even(10000 * rows_loaded / total_rows, 0) / 100 ELSE 0 END AS pct_complete,
    CASE WHEN failed THEN 'error' WHEN rows_loaded >= total_rows THEN 'complete' ELSE 'running' END AS status
FROM loads
