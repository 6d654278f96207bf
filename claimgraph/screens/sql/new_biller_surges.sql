WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
dated AS (
    SELECT *, min(month_no) OVER (PARTITION BY biller) AS opened, min(month_no) OVER () AS earliest,
        max(month_no) OVER () AS latest
    FROM claims
    WHERE biller <> '' AND month_no IS NOT NULL
)
SELECT biller AS npi, min(month) AS first_month, max(month) AS last_month,
    coalesce(sum(amount) FILTER (month_no <= opened + 5), 0)::DECIMAL(28, 2) AS opening_paid,
    cume_dist() OVER (ORDER BY opening_paid) AS opening_percentile, max(month_no) <= max(latest) - 6 AS vanished
FROM dated
WHERE opened >= earliest + 12
GROUP BY biller
