WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
months AS (
    SELECT biller AS npi, month, month_no, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM claims
    WHERE biller <> '' AND month_no IS NOT NULL
    GROUP BY ALL
)
SELECT now.npi, now.month, now.paid, count(*)::INT AS baseline_months, avg(past.paid)::DOUBLE AS baseline,
    now.paid::DOUBLE / baseline AS ratio
FROM months AS now
JOIN months AS past ON past.npi = now.npi AND now.month_no - past.month_no BETWEEN 1 AND 6
GROUP BY 1, 2, 3
HAVING count(*) >= 3 AND sum(past.paid) > 0 AND now.paid * count(*) > 5 * sum(past.paid)
