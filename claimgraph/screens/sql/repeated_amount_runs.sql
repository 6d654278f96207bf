WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
months AS (
    SELECT biller, servicer, hcpcs_code, month, month_no, sum(amount)::DECIMAL(28, 2) AS monthly_paid
    FROM claims
    WHERE biller <> '' AND hcpcs_code <> '' AND month_no IS NOT NULL
    GROUP BY ALL
),
breaks AS (
    SELECT *,
        coalesce(lag(month_no) OVER series <> month_no - 1
            OR lag(monthly_paid) OVER series <> monthly_paid, true) AS starts
    FROM months
    WINDOW series AS (PARTITION BY biller, servicer, hcpcs_code ORDER BY month_no)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY biller, servicer, hcpcs_code ORDER BY month_no) AS run_no FROM breaks
)
SELECT biller AS billing_provider_npi_num, servicer AS servicing_provider_npi_num, hcpcs_code,
    min(month) AS first_month, max(month) AS last_month, count(*)::INT AS run_months, monthly_paid
FROM numbered
WHERE monthly_paid > 0
GROUP BY biller, servicer, hcpcs_code, run_no, monthly_paid
HAVING count(*) >= 4
