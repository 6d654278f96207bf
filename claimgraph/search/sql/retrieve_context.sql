WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
links AS (
    SELECT biller, servicer, count(*) AS edge_rows
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
),
volumes AS (
    SELECT biller AS npi, ('0x' || md5(hcpcs_code)[1:2])::INT % 64 AS slot, sum(total_claims) AS volume
    FROM claims
    WHERE biller <> '' AND hcpcs_code <> '' AND total_claims > 0
    GROUP BY ALL
),
vectors AS (
    SELECT *, volume / sqrt(sum(volume * volume) OVER (PARTITION BY npi)) AS weight FROM volumes
),
padded AS (
    SELECT npi, slot, weight FROM vectors
    UNION
    SELECT npi, -1, 0 FROM vectors
),
cosines AS (
    SELECT asked.npi AS query_npi, other.npi, sum(asked.weight * other.weight) AS score
    FROM padded AS asked
    JOIN padded AS other ON other.slot = asked.slot AND other.npi <> asked.npi
    WHERE asked.npi IN (SELECT npi FROM watchlist)
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_npi ORDER BY round(score, 9) DESC, npi)::INT AS rank FROM cosines
),
spending AS (
    SELECT biller AS npi, sum(paid) AS all_paid, count(*) FILTER (hcpcs_code <> '') AS procedures,
        first(hcpcs_code ORDER BY paid DESC, hcpcs_code) FILTER (hcpcs_code <> '') AS top_code
    FROM (SELECT biller, hcpcs_code, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid FROM claims GROUP BY ALL)
    GROUP BY biller
)
SELECT query_npi, rank, npi,
    'npi=' || npi || '; paid=' || all_paid || '; procedures=' || procedures || '; top_code=' || top_code
        || '; refers_to=' || (SELECT count(*) FROM links WHERE biller = npi)
        || '; referred_by=' || (SELECT count(*) FROM links WHERE servicer = npi) AS context
FROM ranked
JOIN spending USING (npi)
WHERE rank <= 5
