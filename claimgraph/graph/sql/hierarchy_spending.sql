WITH RECURSIVE claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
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
),
beneath AS (
    SELECT unnest(lineage) AS npi, tree.npi AS member, coalesce(paid, 0) AS paid
    FROM tree
    LEFT JOIN (SELECT biller, sum(amount) AS paid FROM claims GROUP BY ALL) ON biller = tree.npi
)
SELECT npi, count(*) - 1 AS descendants, (sum(paid) FILTER (member = npi))::DECIMAL(28, 2) AS own_paid,
    sum(paid)::DECIMAL(28, 2) AS subtree_paid
FROM beneath
GROUP BY npi
