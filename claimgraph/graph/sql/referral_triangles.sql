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
corners AS (
    SELECT one.npi
    FROM ties AS one
    JOIN ties AS other ON other.npi = one.npi AND one.neighbor < other.neighbor
    JOIN ties AS closing ON closing.npi = one.neighbor AND closing.neighbor = other.neighbor
),
counted AS (
    SELECT npi,
        (SELECT count(*) FROM ties WHERE ties.npi = providers.npi) AS neighbors,
        (SELECT count(*) FROM corners WHERE corners.npi = providers.npi) AS triangles
    FROM providers
)
SELECT *, CASE WHEN neighbors > 1 THEN 2 * triangles / (neighbors * (neighbors - 1)) ELSE 0 END AS clustering
FROM counted
