WITH claims AS (
    SELECT *,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
)
SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month, count(*) AS claim_rows,
    count(DISTINCT (total_unique_beneficiaries, total_claims, total_paid)) AS variants,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid, max(amount) AS largest_paid
FROM claims
GROUP BY ALL
HAVING count(*) > 1
