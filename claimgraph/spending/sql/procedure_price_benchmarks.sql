WITH claims AS (
    SELECT *,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
priced AS (
    SELECT hcpcs_code, TRY_CAST(month[1:4] AS INT) AS claim_year,
        (amount::DECIMAL(28, 2) * 100)::DOUBLE / (total_claims * 100) AS price
    FROM claims
    WHERE hcpcs_code <> '' AND month_no IS NOT NULL AND amount > 0 AND total_claims > 0
),
ordered AS (
    SELECT hcpcs_code, claim_year, count(*) AS priced_rows, list(price ORDER BY price) AS prices
    FROM priced GROUP BY ALL
),
interpolated AS (
    SELECT *,
        [prices[floor(x)::INT + 1] + (prices[ceil(x)::INT + 1] - prices[floor(x)::INT + 1]) * (x % 1)
         FOR x IN [(priced_rows - 1) * q::DOUBLE FOR q IN [0.25, 0.5, 0.75, 0.95]]] AS p
    FROM ordered
)
SELECT hcpcs_code, claim_year, priced_rows, p[1] AS p25, p[2] AS p50, p[3] AS p75, p[4] AS p95
FROM interpolated
