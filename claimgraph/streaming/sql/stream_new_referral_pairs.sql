WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer
    FROM provider_claims
),
feed AS (
    SELECT DISTINCT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer
    FROM claim_feed
),
links AS (
    SELECT biller, servicer, count(*) AS edge_rows
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
),
unseen AS (
    SELECT biller AS from_npi, servicer AS to_npi, count(*) AS records, min(published_at) AS first_published_at
    FROM feed
    ANTI JOIN links USING (biller, servicer)
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
)
SELECT *,
    CASE WHEN EXISTS (FROM links WHERE biller = to_npi AND servicer = from_npi) THEN 2
         WHEN EXISTS (FROM links AS away JOIN links AS home ON home.biller = away.servicer
                      WHERE away.biller = to_npi AND home.servicer = from_npi) THEN 3 END AS ring_length
FROM unseen
