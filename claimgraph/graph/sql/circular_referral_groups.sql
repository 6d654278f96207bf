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
reached AS (
    SELECT npi AS origin, npi FROM providers
    UNION
    SELECT origin, servicer FROM reached JOIN links ON biller = npi
)
SELECT there.npi, min(there.origin) AS group_npi, count(*) OVER (PARTITION BY group_npi) AS group_size
FROM reached AS there
JOIN reached AS back ON back.origin = there.npi AND back.npi = there.origin
GROUP BY there.npi
