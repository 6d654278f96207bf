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
placed AS (
    SELECT * REPLACE (coalesce(hcpcs_code, '') AS hcpcs_code),
        CASE WHEN month_no IS NULL THEN '' ELSE month[1:4] END AS claim_year,
        CASE WHEN coalesce(biller, '') = '' OR coalesce(servicer, '') = '' THEN 'unknown'
             WHEN biller = servicer THEN 'self'
             ELSE 'referred' END AS arrangement
    FROM claims
)
SELECT claim_year, hcpcs_code, arrangement, count(*) AS claim_rows, count(DISTINCT nullif(biller, '')) AS billers,
    coalesce(sum(total_claims), 0)::BIGINT AS claims, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
FROM placed
GROUP BY CUBE (claim_year, hcpcs_code, arrangement)
HAVING count(*) > 0
