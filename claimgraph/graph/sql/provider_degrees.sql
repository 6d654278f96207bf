WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
providers AS (
    SELECT biller AS npi FROM claims WHERE biller <> ''
    UNION
    SELECT servicer FROM claims WHERE servicer <> ''
),
links AS (
    SELECT biller, servicer, coalesce(sum(amount), 0) AS paid
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
)
SELECT npi,
    (SELECT count(*) FROM links WHERE biller = npi) AS out_degree,
    (SELECT count(*) FROM links WHERE servicer = npi) AS in_degree,
    (SELECT count(*)
     FROM links AS sent
     JOIN links AS back ON back.biller = sent.servicer AND back.servicer = sent.biller
     WHERE sent.biller = npi) AS mutual_partners,
    (SELECT coalesce(sum(paid), 0) FROM links WHERE biller = npi)::DECIMAL(28, 2) AS out_paid,
    (SELECT coalesce(sum(paid), 0) FROM links WHERE servicer = npi)::DECIMAL(28, 2) AS in_paid
FROM providers
