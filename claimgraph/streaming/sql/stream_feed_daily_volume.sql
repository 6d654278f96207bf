WITH feed AS (
    SELECT DISTINCT *,
        billing_provider_npi_num AS biller,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM claim_feed
)
SELECT published_at::DATE AS published_on, count(*) AS records, count(DISTINCT nullif(biller, '')) AS billers,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid,
    count(*) FILTER (year(published_at) * 12 + strftime(published_at, '%m')::INT - month_no > 3) AS old_records
FROM feed
GROUP BY 1
