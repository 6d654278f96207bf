WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer
    FROM provider_claims
),
providers AS (
    SELECT biller AS npi FROM claims WHERE biller <> ''
    UNION
    SELECT servicer FROM claims WHERE servicer <> ''
)
SELECT (SELECT count(*) FROM providers) AS provider_nodes,
    count(DISTINCT nullif(hcpcs_code, '')) AS procedure_nodes,
    count(*) FILTER (biller <> '' AND hcpcs_code <> '') AS billed_for_relationships,
    count(*) FILTER (biller <> '' AND servicer <> '' AND biller <> servicer) AS referred_to_relationships,
    (SELECT count(*) FROM providers) + procedure_nodes AS total_nodes,
    billed_for_relationships + referred_to_relationships AS total_relationships,
    (SELECT count(*) FROM providers) + procedure_nodes + total_relationships AS row_count
FROM claims
