WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
earners AS (
    SELECT hcpcs_code, sum(amount) AS earned, sum(earned) OVER (PARTITION BY hcpcs_code) AS market,
        sum(earned) OVER (PARTITION BY hcpcs_code ORDER BY earned DESC, biller) - earned AS ahead
    FROM claims
    WHERE biller <> '' AND hcpcs_code <> ''
    GROUP BY hcpcs_code, biller
    HAVING earned > 0
)
SELECT hcpcs_code, count(*) AS billers, sum(earned)::DECIMAL(28, 2) AS paid, max(earned::DOUBLE / market) AS top_share,
    sum((earned::DOUBLE / market) ** 2) AS hhi, count(*) FILTER (2 * ahead < market) AS billers_for_half
FROM earners
GROUP BY ALL
