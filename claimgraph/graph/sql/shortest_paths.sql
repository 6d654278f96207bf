WITH RECURSIVE claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer
    FROM provider_claims
),
links AS (
    SELECT biller, servicer, count(*) AS edge_rows
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
),
walks AS (
    SELECT npi AS source_npi, npi AS target_npi, 0 AS hops FROM watchlist
    UNION
    SELECT source_npi, servicer, hops + 1 FROM walks JOIN links ON biller = target_npi WHERE hops < 20
)
SELECT source_npi, target_npi, min(hops) AS distance
FROM walks
WHERE source_npi <> target_npi
GROUP BY ALL
