WITH RECURSIVE claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
links AS (
    SELECT biller, servicer, coalesce(sum(amount), 0) AS paid
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
),
chains AS (
    SELECT [biller, servicer] AS route, paid AS weakest FROM links WHERE biller IN (SELECT npi FROM watchlist)
    UNION ALL
    SELECT list_append(route, servicer), least(weakest, paid)
    FROM chains
    JOIN links ON biller = route[-1]
    WHERE len(route) <= 3 AND NOT list_contains(route, servicer)
)
SELECT route[1] AS source_npi, route[-1] AS target_npi, (len(route) - 1)::INT AS depth,
    array_to_string(route, '>') AS path, weakest::DECIMAL(28, 2) AS weakest_paid
FROM chains
