WITH billed AS (
    SELECT billing_provider_npi_num AS npi, hcpcs_code, count(*) OVER (PARTITION BY hcpcs_code) AS billers
    FROM provider_claims
    WHERE billing_provider_npi_num <> '' AND hcpcs_code <> ''
    GROUP BY 1, 2
)
SELECT a.hcpcs_code AS code_a, b.hcpcs_code AS code_b, count(*) AS billers_both,
    a.billers AS billers_a, b.billers AS billers_b,
    count(*) * (SELECT count(DISTINCT npi) FROM billed) / (a.billers * b.billers) AS lift
FROM billed AS a
JOIN billed AS b ON a.npi = b.npi AND a.hcpcs_code < b.hcpcs_code
GROUP BY code_a, code_b, billers_a, billers_b
HAVING count(*) >= 5
