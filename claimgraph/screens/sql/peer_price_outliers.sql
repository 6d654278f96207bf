WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
prices AS (
    SELECT biller AS npi, hcpcs_code, sum(total_claims)::BIGINT AS claims, sum(amount)::DECIMAL(28, 2) AS paid,
        (sum(amount) * 100)::HUGEINT / (sum(total_claims) * 100) AS price
    FROM claims
    WHERE biller <> '' AND hcpcs_code <> '' AND amount > 0 AND total_claims > 0
    GROUP BY ALL
),
markets AS (
    SELECT hcpcs_code, peers,
        [ordered[floor(x)::INT + 1] + (ordered[ceil(x)::INT + 1] - ordered[floor(x)::INT + 1]) * (x % 1)
         FOR x IN [(peers - 1) * q::DOUBLE FOR q IN [0.25, 0.5, 0.75]]] AS quartile
    FROM (SELECT hcpcs_code, count(*) AS peers, list(price ORDER BY price) AS ordered FROM prices GROUP BY ALL)
)
SELECT prices.*, peers, quartile[2] AS peer_median, quartile[3] + 3 * (quartile[3] - quartile[1]) AS fence
FROM prices
JOIN markets USING (hcpcs_code)
WHERE peers >= 10 AND price > fence
