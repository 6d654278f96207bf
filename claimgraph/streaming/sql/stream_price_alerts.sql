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
usual AS (
    SELECT hcpcs_code, sum(amount) AS usual_paid, sum(total_claims)::BIGINT AS usual_claims
    FROM claims
    WHERE hcpcs_code <> '' AND amount > 0 AND total_claims > 0
    GROUP BY ALL
    HAVING count(*) >= 30
)
SELECT record_id, billing_provider_npi_num, hcpcs_code, claim_from_month,
    (amount::DECIMAL(28, 2) * 100)::DOUBLE / (total_claims * 100) AS price,
    (usual_paid * 100)::DOUBLE / (usual_claims * 100) AS usual_price
FROM feed
JOIN usual USING (hcpcs_code)
WHERE amount > 0 AND total_claims > 0 AND amount::DECIMAL(38, 2) * usual_claims > 3 * usual_paid * total_claims
