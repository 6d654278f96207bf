WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
)
SELECT biller AS from_npi, servicer AS to_npi, hcpcs_code, month, total_claims::INT AS claims, amount AS paid,
    total_unique_beneficiaries::INT AS beneficiaries
FROM claims
