WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
totals AS (
    SELECT hcpcs_code, biller AS npi, coalesce(sum(total_claims), 0)::BIGINT AS claims,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM claims
    WHERE biller <> '' AND hcpcs_code <> ''
    GROUP BY ALL
)
SELECT hcpcs_code, row_number() OVER (PARTITION BY hcpcs_code ORDER BY paid DESC, npi)::INT AS rank, npi, claims, paid
FROM totals
QUALIFY rank <= 10
