WITH claims AS (
    SELECT *,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
feed AS (
    SELECT DISTINCT *,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM claim_feed
),
winners AS (
    SELECT *, count(*) OVER same_key AS versions
    FROM feed
    WINDOW same_key AS (PARTITION BY billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month)
    QUALIFY row_number() OVER (same_key ORDER BY published_at DESC, record_id DESC) = 1
),
replaced AS (
    SELECT record_id, count(*) AS old_rows, sum(old.amount) AS old_paid,
        bool_and(old.amount IS NOT DISTINCT FROM winners.amount
            AND old.total_claims IS NOT DISTINCT FROM winners.total_claims
            AND old.total_unique_beneficiaries IS NOT DISTINCT FROM winners.total_unique_beneficiaries) AS is_same
    FROM claims AS old
    JOIN winners
        ON old.billing_provider_npi_num IS NOT DISTINCT FROM winners.billing_provider_npi_num
        AND old.servicing_provider_npi_num IS NOT DISTINCT FROM winners.servicing_provider_npi_num
        AND old.hcpcs_code IS NOT DISTINCT FROM winners.hcpcs_code
        AND old.claim_from_month IS NOT DISTINCT FROM winners.claim_from_month
    GROUP BY ALL
)
SELECT record_id, billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month, versions,
    coalesce(old_rows, 0) AS old_rows, coalesce(old_paid, 0)::DECIMAL(28, 2) AS old_paid, amount AS new_paid,
    CASE WHEN is_same IS NULL THEN 'added' WHEN old_rows = 1 AND is_same THEN 'unchanged'
        ELSE 'restated' END AS change_kind
FROM winners
LEFT JOIN replaced USING (record_id)
