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
),
claims AS (
    SELECT is_after, billing_provider_npi_num AS biller, servicing_provider_npi_num AS servicer, hcpcs_code,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM (SELECT *, false AS is_after FROM provider_claims UNION ALL BY NAME SELECT *, true AS is_after FROM merged)
),
graph AS (
    SELECT DISTINCT 'graph_providers' AS table_name, is_after, npi AS node, NULL::DECIMAL(18, 2) AS amount
    FROM (SELECT is_after, unnest([biller, servicer]) AS npi FROM claims)
    WHERE npi <> ''
    UNION ALL
    SELECT DISTINCT 'graph_procedures', is_after, hcpcs_code, NULL FROM claims WHERE hcpcs_code <> ''
    UNION ALL
    SELECT 'graph_billed_for', is_after, NULL, amount FROM claims WHERE biller <> '' AND hcpcs_code <> ''
    UNION ALL
    SELECT 'graph_referred_to', is_after, NULL, amount FROM claims WHERE biller <> '' AND servicer NOT IN ('', biller)
    UNION ALL
    SELECT unnest(['graph_providers', 'graph_procedures', 'graph_billed_for', 'graph_referred_to']), NULL, NULL, NULL
)
SELECT table_name, count(*) FILTER (NOT is_after) AS rows_before, count(*) FILTER (is_after) AS rows_after,
    coalesce(sum(amount) FILTER (is_after), 0)::DECIMAL(28, 2) AS paid_after
FROM graph
GROUP BY ALL
