WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
billers AS (
    SELECT biller AS npi, count(*) AS amounts, histogram((amount::VARCHAR)[1]) AS seen
    FROM claims
    WHERE biller <> '' AND amount >= 1
    GROUP BY ALL
    HAVING count(*) >= 100
),
digits AS (
    SELECT npi, amounts, digit, coalesce(seen[digit::VARCHAR], 0) AS observed,
        amounts * log10(1 + 1 / digit) AS expected
    FROM (SELECT *, unnest(range(1, 10))::INT AS digit FROM billers)
)
SELECT npi, amounts, sum((observed - expected) ** 2 / expected) AS chi_square,
    first(digit ORDER BY observed - expected DESC, digit) AS excess_digit
FROM digits
GROUP BY ALL
