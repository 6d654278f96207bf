WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller
    FROM provider_claims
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
)
SELECT query_npi, rank, npi, score FROM ranked WHERE rank <= 10
