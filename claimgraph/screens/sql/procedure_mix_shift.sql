WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        claim_from_month AS month,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
volumes AS (
    SELECT biller AS npi, TRY_CAST(month[1:4] AS INT) AS claim_year, hcpcs_code,
        sum(sum(total_claims)) OVER (PARTITION BY npi, claim_year)::BIGINT AS yearly, sum(total_claims) AS volume
    FROM claims
    WHERE biller <> '' AND hcpcs_code <> '' AND month_no IS NOT NULL AND total_claims > 0
    GROUP BY 1, 2, 3
)
SELECT now.npi, now.claim_year, now.yearly AS claims, years.yearly AS prior_claims,
    count(*) FILTER (past.volume IS NULL) AS new_codes,
    sum(greatest(now.volume * years.yearly - coalesce(past.volume, 0) * now.yearly, 0))
        / (now.yearly::HUGEINT * years.yearly) AS mix_shift
FROM volumes AS now
JOIN (SELECT DISTINCT npi, claim_year, yearly FROM volumes) AS years
    ON years.npi = now.npi AND years.claim_year = now.claim_year - 1
LEFT JOIN volumes AS past
    ON past.npi = now.npi AND past.claim_year = now.claim_year - 1 AND past.hcpcs_code = now.hcpcs_code
GROUP BY 1, 2, 3, 4
