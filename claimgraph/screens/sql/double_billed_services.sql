WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
charges AS (
    SELECT servicer AS npi, hcpcs_code, month, biller, coalesce(sum(total_claims), 0)::BIGINT AS claims,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS charged
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND hcpcs_code <> '' AND month <> ''
    GROUP BY ALL
)
SELECT npi, hcpcs_code, month, count(*) AS billers, sum(claims)::BIGINT AS claims, sum(charged)::DECIMAL(28, 2) AS paid,
    first(biller ORDER BY charged DESC, biller) AS top_biller, max(charged) AS top_paid
FROM charges
GROUP BY ALL
HAVING count(*) > 1
