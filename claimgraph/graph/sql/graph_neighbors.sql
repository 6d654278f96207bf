WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
referrals AS (
    SELECT * FROM claims WHERE biller <> '' AND servicer <> '' AND biller <> servicer
),
billing AS (
    SELECT * FROM claims WHERE biller <> '' AND hcpcs_code <> ''
),
hops (key_kind, key_value, relation, neighbor, amount) AS (
    SELECT 'billing', biller, 'procedures', hcpcs_code, amount FROM billing
    UNION ALL
    SELECT 'procedure', hcpcs_code, 'providers', biller, amount FROM billing
    UNION ALL
    SELECT 'billing', biller, 'referrals_out', servicer, amount FROM referrals
    UNION ALL
    SELECT 'servicing', servicer, 'referrals_in', biller, amount FROM referrals
)
SELECT request_id, relation, neighbor, count(*) AS edge_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
FROM lookup_requests
JOIN hops USING (key_kind, key_value)
GROUP BY ALL
