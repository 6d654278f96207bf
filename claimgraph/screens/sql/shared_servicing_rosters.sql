WITH claims AS (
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
rosters AS (
    SELECT *, count(*) OVER (PARTITION BY biller) AS roster FROM links
)
SELECT a.biller AS npi_a, b.biller AS npi_b, a.roster AS roster_a, b.roster AS roster_b,
    count(*) AS shared_providers, count(*) / (a.roster + b.roster - count(*)) AS jaccard
FROM rosters AS a
JOIN rosters AS b ON a.servicer = b.servicer AND a.biller < b.biller
GROUP BY 1, 2, 3, 4
HAVING shared_providers >= 3 AND jaccard >= 0.25
