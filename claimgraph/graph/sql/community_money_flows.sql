WITH RECURSIVE claims AS (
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
),
flows AS (
    SELECT sender.community AS origin, receiver.community AS destination, paid
    FROM links
    JOIN labels AS sender ON sender.npi = biller AND sender.step = 5
    JOIN labels AS receiver ON receiver.npi = servicer AND receiver.step = 5
),
totals AS (
    SELECT *,
        (SELECT sum(paid) FROM flows WHERE origin = community AND destination = community) AS internal_paid,
        (SELECT sum(paid) FROM flows WHERE origin = community AND destination <> community) AS outgoing_paid,
        (SELECT sum(paid) FROM flows WHERE origin <> community AND destination = community) AS incoming_paid
    FROM (SELECT community, count(*) AS members FROM labels WHERE step = 5 GROUP BY ALL)
)
SELECT community, members, coalesce(internal_paid, 0)::DECIMAL(28, 2) AS internal_paid,
    coalesce(outgoing_paid, 0)::DECIMAL(28, 2) AS outgoing_paid,
    coalesce(incoming_paid, 0)::DECIMAL(28, 2) AS incoming_paid
FROM totals
