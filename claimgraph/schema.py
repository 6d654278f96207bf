"""Column names and schemas of the library's input tables."""

BILLING = "billing_provider_npi_num"
SERVICING = "servicing_provider_npi_num"
CODE = "hcpcs_code"
MONTH = "claim_from_month"
BENEFICIARIES = "total_unique_beneficiaries"
CLAIMS = "total_claims"
PAID = "total_paid"

KEY_COLUMNS = (BILLING, SERVICING, CODE, MONTH)
MEASURE_COLUMNS = (BENEFICIARIES, CLAIMS, PAID)
CLAIM_COLUMNS = KEY_COLUMNS + MEASURE_COLUMNS

CLAIM_TYPES = dict.fromkeys(KEY_COLUMNS, "string") | {
    BENEFICIARIES: "bigint",
    CLAIMS: "bigint",
    PAID: "double",
}

# Maximum length, in Unicode characters, of an NPI, code or month in the typed claims table.
MAX_TEXT_LENGTH = 10

CLAIMS_SCHEMA = ", ".join(
    f"{name} {sql_type}" for name, sql_type in CLAIM_TYPES.items()
)
FEED_SCHEMA = f"record_id bigint, published_at timestamp_ntz, {CLAIMS_SCHEMA}"
LEDGER_SCHEMA = (
    "run_id bigint, batch_no bigint, batch_rows bigint, batch_seconds double, total_rows bigint, "
    "failed boolean, logged_at timestamp_ntz"
)

# Schemas of the tables in a data folder, each stored as NAME.parquet.
TABLE_SCHEMAS = {
    "provider_claims": CLAIMS_SCHEMA,
    "claim_feed": FEED_SCHEMA,
    "copy_lines": "line_id bigint, line_text string",
    "landing_files": "file_path string, file_bytes binary",
    "file_manifest": "file_path string, pinned_sha256 string",
    "run_records": "run_id bigint, suite_id bigint, stage_no int, record_json string",
    "load_batches": LEDGER_SCHEMA,
    "review_outcomes": "review_id bigint, npi string, opened_on date, fraud_found int",
    "watchlist": "entry_id bigint, case_id bigint, npi string",
    "lookup_requests": "request_id bigint, key_kind string, key_value string, from_month string, to_month string",
    "procedure_catalog": "hcpcs_code string, specialty string, description string",
    "review_glossary": "term_id bigint, term string, screen string",
    "review_questions": "question_id bigint, question_text string",
}

# Maps each key kind to its claims column, for lookups and key reports.
KEY_COLUMN_BY_KIND = {"billing": BILLING, "servicing": SERVICING, "procedure": CODE}
