WITH roles AS (
    SELECT *, 'billing' AS npi_role, billing_provider_npi_num AS npi FROM claim_feed
    UNION ALL
    SELECT *, 'servicing', servicing_provider_npi_num FROM claim_feed
)
SELECT DISTINCT record_id, case_id, npi_role, npi, published_at, hcpcs_code, claim_from_month, total_paid
FROM roles
JOIN watchlist USING (npi)
WHERE case_id IS NOT NULL AND npi <> ''
