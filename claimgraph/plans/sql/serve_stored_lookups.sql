WITH typed AS (
    SELECT billing_provider_npi_num AS biller, servicing_provider_npi_num AS servicer, hcpcs_code AS code,
        claim_from_month AS month, TRY_CAST(total_paid::VARCHAR AS DECIMAL(18, 2)) AS amount, true AS is_stored,
        biller <> '' AND code <> '' AS is_billing,
        biller <> '' AND servicer <> '' AND biller <> servicer AS is_referral
    FROM provider_claims
    WHERE coalesce(greatest(length(biller), length(servicer), length(code), length(month)), 0) <= 10
)
SELECT request_id, count(is_stored) AS claim_rows, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS paid,
    count(DISTINCT code) FILTER (key_kind = 'billing' AND is_billing) AS procedures,
    count(DISTINCT biller) FILTER (key_kind = 'procedure' AND is_billing) AS providers,
    count(DISTINCT servicer) FILTER (key_kind = 'billing' AND is_referral) AS referrals_out,
    count(DISTINCT biller) FILTER (key_kind = 'servicing' AND is_referral) AS referrals_in
FROM lookup_requests
LEFT JOIN typed
    ON key_value = CASE key_kind WHEN 'billing' THEN biller WHEN 'servicing' THEN servicer WHEN 'procedure' THEN code END
    AND (from_month IS NULL OR month >= from_month)
    AND (to_month IS NULL OR month <= to_month)
GROUP BY request_id
