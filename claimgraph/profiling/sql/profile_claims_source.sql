SELECT count(*) AS row_count, 7 AS column_count, count(DISTINCT billing_provider_npi_num) AS billing_npis,
    count(DISTINCT servicing_provider_npi_num) AS servicing_npis, count(DISTINCT hcpcs_code) AS hcpcs_codes,
    min(claim_from_month) AS min_month, max(claim_from_month) AS max_month
FROM provider_claims
