WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
)
SELECT claim_from_month, count(*) AS row_count, count(DISTINCT biller) AS billing_npis,
    count(DISTINCT servicer) AS servicing_npis, count(DISTINCT hcpcs_code) AS hcpcs_codes,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
FROM claims
GROUP BY ALL
