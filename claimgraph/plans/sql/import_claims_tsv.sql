WITH split AS (
    SELECT line_id, [nullif(part, '\N') FOR part IN string_split(line_text, chr(9))] AS field FROM copy_lines
),
judged AS (
    SELECT *,
        CASE WHEN len(field) <> 7 THEN 'field_count'
             WHEN list_max([length(part) FOR part IN field[1:4]]) > 10 THEN 'too_long'
             WHEN list_bool_or([
                      NOT regexp_full_match(part, '[+-]?[0-9]+') OR TRY_CAST(part AS BIGINT) IS NULL
                      FOR part IN field[5:6] IF part IS NOT NULL
                  ])
               OR NOT regexp_full_match(field[7], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
               OR field[7] IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST(field[7] AS DOUBLE)), false)
             THEN 'bad_number'
             ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN field END AS kept
    FROM split
)
SELECT line_id, status, kept[1] AS billing_provider_npi_num, kept[2] AS servicing_provider_npi_num,
    kept[3] AS hcpcs_code, kept[4] AS claim_from_month, kept[5]::BIGINT AS total_unique_beneficiaries,
    kept[6]::BIGINT AS total_claims, kept[7]::DOUBLE AS total_paid
FROM judged
