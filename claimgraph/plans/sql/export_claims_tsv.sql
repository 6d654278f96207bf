SELECT nullif(billing_provider_npi_num, '\N') AS billing_provider_npi_num,
    nullif(servicing_provider_npi_num, '\N') AS servicing_provider_npi_num,
    nullif(hcpcs_code, '\N') AS hcpcs_code,
    nullif(claim_from_month, '\N') AS claim_from_month,
    total_unique_beneficiaries, total_claims, total_paid
FROM provider_claims
