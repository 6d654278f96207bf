WITH winners AS (
    SELECT * FROM claim_feed
    QUALIFY row_number() OVER (
        PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month
        ORDER BY published_at DESC, record_id DESC
    ) = 1
),
merged AS (
    SELECT *, NULL::BIGINT AS record_id
    FROM provider_claims AS old
    ANTI JOIN winners
        ON old.billing_provider_npi_num IS NOT DISTINCT FROM winners.billing_provider_npi_num
        AND old.servicing_provider_npi_num IS NOT DISTINCT FROM winners.servicing_provider_npi_num
        AND old.hcpcs_code IS NOT DISTINCT FROM winners.hcpcs_code
        AND old.claim_from_month IS NOT DISTINCT FROM winners.claim_from_month
    UNION ALL BY NAME
    SELECT * EXCLUDE (published_at) FROM winners
)
SELECT * FROM merged
