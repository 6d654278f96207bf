WITH volumes AS (
    SELECT billing_provider_npi_num AS npi, hcpcs_code, sum(total_claims)::BIGINT AS claims,
        sum(total_unique_beneficiaries)::BIGINT AS beneficiaries
    FROM provider_claims
    WHERE billing_provider_npi_num <> '' AND hcpcs_code <> '' AND total_claims > 0 AND total_unique_beneficiaries > 0
    GROUP BY ALL
)
SELECT *, claims / beneficiaries AS intensity, count(*) OVER market - 1 AS other_billers,
    (sum(claims) OVER market - claims) / (sum(beneficiaries) OVER market - beneficiaries) AS peer_intensity
FROM volumes
WINDOW market AS (PARTITION BY hcpcs_code)
QUALIFY other_billers >= 5 AND intensity > 2 * peer_intensity
