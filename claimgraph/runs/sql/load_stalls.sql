SELECT run_id, batch_no, batch_seconds, median(batch_seconds) OVER same_load AS median_seconds,
    batch_seconds - median_seconds AS lost_seconds
FROM (SELECT DISTINCT * FROM load_batches)
WHERE batch_seconds > 0
WINDOW same_load AS (PARTITION BY run_id)
QUALIFY count(*) OVER same_load >= 5 AND batch_seconds > 10 * median_seconds
