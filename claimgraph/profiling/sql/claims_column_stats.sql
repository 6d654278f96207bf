WITH names AS (
    SELECT unnest(['billing_provider_npi_num', 'servicing_provider_npi_num', 'hcpcs_code', 'claim_from_month',
                   'total_unique_beneficiaries', 'total_claims', 'total_paid']) AS column_name,
        unnest(range(7)) AS column_no
),
cells AS (
    SELECT unnest(range(7)) AS column_no,
        unnest([billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month]) AS text,
        unnest([NULL, NULL, NULL, NULL, total_unique_beneficiaries, total_claims]) AS whole,
        unnest([NULL, NULL, NULL, NULL, total_unique_beneficiaries, total_claims, total_paid]) AS number
    FROM provider_claims
)
SELECT column_name, count(cells.column_no) AS row_count, row_count - count(text) - count(number) AS null_count,
    greatest(count(DISTINCT text), count(DISTINCT whole), count(DISTINCT number)) AS distinct_count,
    min(text) AS min_text, max(text) AS max_text, max(length(text))::INT AS max_length,
    min(number) AS min_number, max(number) AS max_number
FROM names
LEFT JOIN cells ON cells.column_no = names.column_no
GROUP BY column_name
