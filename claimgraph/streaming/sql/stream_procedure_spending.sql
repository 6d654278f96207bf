WITH winners AS (
    SELECT * FROM claim_feed
    QUALIFY row_number() OVER (
        PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month
        ORDER BY published_at DESC, record_id DESC
    ) = 1
)
SELECT hcpcs_code, claim_from_month, count(*) AS claim_rows, coalesce(sum(total_claims), 0)::BIGINT AS claims,
    coalesce(sum(TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS paid
FROM winners
GROUP BY ALL
