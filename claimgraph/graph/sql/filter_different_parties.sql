SELECT *
FROM provider_claims
WHERE billing_provider_npi_num <> '' AND servicing_provider_npi_num NOT IN ('', billing_provider_npi_num)
