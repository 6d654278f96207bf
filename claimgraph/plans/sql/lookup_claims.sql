SELECT request_id, provider_claims.*
FROM lookup_requests
JOIN provider_claims
    ON key_value = CASE key_kind WHEN 'billing' THEN billing_provider_npi_num
                                 WHEN 'servicing' THEN servicing_provider_npi_num
                                 WHEN 'procedure' THEN hcpcs_code END
WHERE (from_month IS NULL OR claim_from_month >= from_month) AND (to_month IS NULL OR claim_from_month <= to_month)
