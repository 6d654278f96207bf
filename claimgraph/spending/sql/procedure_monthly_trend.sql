WITH claims AS (
    SELECT *,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
months AS (
    SELECT hcpcs_code, month, month_no, coalesce(sum(total_claims), 0)::BIGINT AS claims,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM claims
    WHERE hcpcs_code <> '' AND month_no IS NOT NULL
    GROUP BY ALL
)
SELECT now.hcpcs_code, now.month, now.claims, now.paid,
    (sum(past.paid) FILTER (past.month_no > now.month_no - 12))::DECIMAL(28, 2) AS trailing_paid,
    now.paid::DOUBLE / max(past.paid::DOUBLE) FILTER (past.month_no = now.month_no - 12 AND past.paid > 0)
        AS yearly_ratio
FROM months AS now
JOIN months AS past ON past.hcpcs_code = now.hcpcs_code AND now.month_no - past.month_no BETWEEN 0 AND 12
GROUP BY 1, 2, 3, 4
