SELECT billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month,
    total_unique_beneficiaries, total_claims, total_paid
FROM provider_claims
