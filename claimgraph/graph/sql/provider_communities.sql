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
labels AS (
    SELECT npi, npi AS community, 0 AS step FROM providers
    UNION ALL
    SELECT npi, first(community ORDER BY votes DESC, community), step + 1
    FROM (
        SELECT voter.npi, community, step, count(*) AS votes
        FROM (SELECT * FROM ties UNION ALL SELECT npi, npi FROM providers) AS voter
        JOIN labels ON labels.npi = voter.neighbor
        WHERE step < 5
        GROUP BY ALL
    )
    GROUP BY npi, step
)
SELECT npi, community, count(*) OVER (PARTITION BY community) AS community_size
FROM labels
WHERE step = 5
