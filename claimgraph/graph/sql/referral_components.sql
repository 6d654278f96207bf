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
links AS (
    SELECT biller, servicer, count(*) AS edge_rows
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
),
ties AS (
    SELECT biller AS npi, servicer AS neighbor FROM links
    UNION
    SELECT servicer, biller FROM links
),
reached AS (
    SELECT npi AS origin, npi FROM providers
    UNION
    SELECT origin, neighbor FROM reached JOIN ties USING (npi) WHERE neighbor > origin
)
SELECT npi, min(origin) AS component, count(*) OVER (PARTITION BY component) AS component_size
FROM reached
GROUP BY npi
