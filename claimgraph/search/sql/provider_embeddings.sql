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
)
SELECT npi, claims, [coalesce(weights[slot], 0) FOR slot IN range(64)] AS embedding
FROM (SELECT npi, sum(volume)::BIGINT AS claims, map_from_entries(list((slot, weight))) AS weights
    FROM vectors GROUP BY npi)
