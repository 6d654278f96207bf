WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
)
SELECT biller AS npi, count(*) AS claim_rows, coalesce(sum(total_claims), 0)::BIGINT AS claims,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid,
    coalesce(sum(amount) FILTER (servicer NOT IN ('', biller)), 0)::DECIMAL(28, 2) AS referred_paid,
    count(DISTINCT nullif(hcpcs_code, '')) AS procedures, count(DISTINCT month_no) AS active_months,
    arg_min(month, month_no) AS first_month, arg_max(month, month_no) AS last_month
FROM claims
WHERE biller <> ''
GROUP BY biller
