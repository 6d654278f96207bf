WITH RECURSIVE claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer
    FROM provider_claims
),
providers AS (
    SELECT biller AS npi FROM claims WHERE biller <> ''
    UNION
    SELECT servicer FROM claims WHERE servicer <> ''
),
parents AS (
    SELECT servicer AS npi, biller AS parent_npi
    FROM claims
    WHERE servicer <> ''
    GROUP BY servicer, biller
    QUALIFY biller <> '' AND biller <> servicer AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY servicer)
),
tree AS (
    SELECT npi, [npi] AS lineage FROM providers ANTI JOIN parents USING (npi)
    UNION ALL
    SELECT parents.npi, list_append(lineage, parents.npi) FROM tree JOIN parents ON parent_npi = tree.npi
)
SELECT npi, parent_npi, lineage IS NOT NULL AS in_tree, lineage[1] AS root_npi, (len(lineage) - 1)::INT AS depth,
    array_to_string(lineage, '.') AS label_path
FROM providers
LEFT JOIN parents USING (npi)
LEFT JOIN tree USING (npi)
