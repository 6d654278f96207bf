WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount
    FROM provider_claims
),
pairs AS (
    SELECT biller AS from_npi, servicer AS to_npi, count(*) AS edge_rows,
        coalesce(sum(total_claims), 0)::BIGINT AS claims, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid
    FROM claims
    WHERE biller <> '' AND servicer <> '' AND biller <> servicer
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY paid DESC, from_npi, to_npi)::INT AS rank, *
FROM pairs
QUALIFY rank <= 20
