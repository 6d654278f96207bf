WITH RECURSIVE claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        claim_from_month AS month,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
links AS (
    SELECT hcpcs_code, month, biller, servicer, coalesce(sum(amount), 0) AS paid
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer AND hcpcs_code <> '' AND month <> ''
    GROUP BY ALL
),
paths AS (
    SELECT hcpcs_code, month, [biller] AS members, servicer AS head, paid FROM links
    UNION ALL
    SELECT links.hcpcs_code, links.month, list_append(members, head), servicer, paths.paid + links.paid
    FROM paths
    JOIN links ON biller = head AND links.hcpcs_code = paths.hcpcs_code AND links.month = paths.month
    WHERE len(members) < 5 AND head > members[1] AND NOT list_contains(members, head)
)
SELECT hcpcs_code, month, array_to_string(members, '>') AS ring, len(members)::INT AS ring_length,
    paid::DECIMAL(28, 2) AS paid
FROM paths
WHERE head = members[1]
