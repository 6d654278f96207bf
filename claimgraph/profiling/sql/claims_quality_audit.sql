WITH claims AS (
    SELECT *,
        billing_provider_npi_num AS biller,
        servicing_provider_npi_num AS servicer,
        claim_from_month AS month,
        CASE WHEN regexp_full_match(claim_from_month, '[0-9]{4}-(0[1-9]|1[0-2])')
             THEN claim_from_month[1:4]::INT * 12 + claim_from_month[6:7]::INT END AS month_no
    FROM provider_claims
),
counted AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (coalesce(biller, '') = '') AS missing_billing,
        count(*) FILTER (coalesce(servicer, '') = '') AS missing_servicing,
        count(*) FILTER (coalesce(hcpcs_code, '') = '') AS missing_code,
        count(*) FILTER (greatest(length(biller), length(servicer), length(hcpcs_code), length(month)) > 10)
            AS too_long,
        count(*) FILTER (month_no IS NULL) AS bad_month,
        count(*) FILTER (total_unique_beneficiaries IS NULL OR total_claims IS NULL OR total_paid IS NULL
                         OR isnan(total_paid)) AS missing_measure,
        count(*) FILTER (total_unique_beneficiaries < 0 OR total_claims < 0 OR total_paid < 0) AS negative_measure,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM provider_claims)) AS repeated_row
    FROM claims
)
SELECT rule_name, failing_rows, total_rows
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME rule_name VALUE failing_rows)
