import json
from datetime import UTC, datetime

from pyspark.sql import functions as F

from claimgraph.runs import documents, queries
from claimgraph.schema import TABLE_SCHEMAS
from claimgraph.session import settings_applied
from tests.support import make_df, read_table_rows


def records(spark, *payloads):
    return make_df(
        spark,
        [(run_id, 1, 1, payload) for run_id, payload in enumerate(payloads)],
        TABLE_SCHEMAS["run_records"],
    )


def decoded(payload):
    try:
        document = json.loads(payload)
    except ValueError:
        return None
    return (
        document
        if isinstance(document, dict) and isinstance(document.get("name"), str)
        else None
    )


def test_run_log_matches_python_json_parser(spark, sample_dir):
    log_rows = queries.run_log_ingest(spark, sample_dir).collect()
    expected_documents = {
        run_id: decoded(payload)
        for run_id, _, _, payload in read_table_rows(sample_dir, "run_records")
    }
    assert sorted(row.run_id for row in log_rows) == sorted(expected_documents)
    for row in log_rows:
        document = expected_documents[row.run_id]
        if document is None:
            assert row[1:] == (False, *[None] * 12)
            continue
        assert (row.valid, row.name, row.error) == (
            True,
            document["name"],
            document.get("error"),
        )
        assert row.successful == (not document.get("error"))
        assert all(
            row[name] == document.get(name, 0) for name in documents.NUMERIC_FIELDS
        )
        assert json.loads(row.metadata_json) == document.get("metadata", {})
        assert row.target_table == document.get("metadata", {}).get("table")
        assert (row.recorded_at and row.recorded_at.astimezone(UTC)) == (
            datetime.fromisoformat(document["timestamp"])
            if "timestamp" in document
            else None
        )


def test_iso_timestamp_parsing_ignores_session_time_zone(spark):
    timestamps = [
        "1970-01-01T02:00:01.000002+02:00",
        "1970-01-01T00:01Z",
        "1970-01-01 00:00:03",
        "1970-02-30T00:00:00Z",
        "1970",
        5,
    ]
    with settings_applied(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        runs_df = documents.parse_runs(
            records(
                spark,
                *(
                    json.dumps({"name": "a", "timestamp": timestamp})
                    for timestamp in timestamps
                ),
            )
        )
        epoch_micros = [
            row[0]
            for row in runs_df.orderBy("run_id")
            .select(F.unix_micros("recorded_at"))
            .collect()
        ]
    assert epoch_micros == [1_000_002, 60_000_000, 3_000_000, None, None, None]


def test_reingestion_adds_only_new_runs(spark, warehouse):
    payloads = [
        '{"name": "a", "metadata": {"table": 7}}',
        '{"name": "cut',
        '{"name": "b", "metadata": null}',
    ]
    documents.ingest_run_log(records(spark, *payloads[:2]), warehouse)
    documents.ingest_run_log(records(spark, *payloads), warehouse)
    log_df = (
        documents.read_run_log(warehouse)
        .orderBy("run_id")
        .select("name", "metadata_json", "target_table")
    )
    assert log_df.collect() == [
        ("a", '{"table":7}', None),
        (None, None, None),
        ("b", "{}", None),
    ]
    assert [
        row.record_json for row in warehouse.read(documents.INVALID_DOCUMENTS).collect()
    ] == [payloads[1]]
