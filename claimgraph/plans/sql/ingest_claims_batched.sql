SELECT *
FROM provider_claims
WHERE coalesce(greatest(length(billing_provider_npi_num), length(servicing_provider_npi_num),
                        length(hcpcs_code), length(claim_from_month)), 0) <= 10
