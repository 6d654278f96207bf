-- DuckDB has no NFKC, so this states it only for the full-width forms of ASCII and the two wide spaces.
WITH folding AS (
    SELECT string_agg(chr(code::INTEGER + 65248), '' ORDER BY code) || chr(160) || chr(12288) AS wide,
        string_agg(chr(code::INTEGER), '' ORDER BY code) || '  ' AS narrow
    FROM range(33, 127) AS codes(code)
),
tidied AS (
    SELECT provider_claims.*,
        [billing_provider_npi_num, servicing_provider_npi_num, hcpcs_code, claim_from_month] AS source,
        list_transform(source, lambda text: nullif(nullif(
            translate(trim(translate(text, wide, narrow), ' "' || chr(9)),
                      'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''), '\N')) AS tidy
    FROM provider_claims, folding
),
mended AS (
    SELECT *, [
        regexp_replace(tidy[1], '\.0$', ''),
        regexp_replace(tidy[2], '\.0$', ''),
        tidy[3],
        CASE WHEN regexp_full_match(tidy[4], '[0-9]{2}/[0-9]{4}') THEN tidy[4][4:] || '-' || tidy[4][:2]
             WHEN regexp_matches(tidy[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN tidy[4][:7]
             ELSE tidy[4] END
    ] AS new
    FROM tidied
),
judged AS (
    SELECT *,
        CASE WHEN regexp_full_match(new[1], '[0-9A-Z]{10}') IS NOT TRUE THEN 'bad_billing'
             WHEN NOT regexp_full_match(new[2], '[0-9A-Z]{10}') THEN 'bad_servicing'
             WHEN regexp_full_match(new[3], '[0-9A-Z]{5}') IS NOT TRUE THEN 'bad_code'
             WHEN regexp_full_match(new[4], '[0-9]{4}-(0[1-9]|1[0-2])') IS NOT TRUE THEN 'bad_month'
             WHEN new IS DISTINCT FROM source THEN 'repaired'
             ELSE 'clean' END AS status,
        if(status = 'repaired', new, source) AS kept
    FROM mended
)
SELECT kept[1] AS billing_provider_npi_num, kept[2] AS servicing_provider_npi_num, kept[3] AS hcpcs_code,
    kept[4] AS claim_from_month, total_unique_beneficiaries, total_claims, total_paid, status
FROM judged
