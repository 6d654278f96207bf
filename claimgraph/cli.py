"""The command line: ``python -m claimgraph COMMAND``. A command that fails exits with status 1."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from claimgraph.definitions import get_all_queries
from claimgraph.graph.model import count_constraint_violations, get_one_hop_neighbors
from claimgraph.operators.lookup import Requests, find_requested_claims
from claimgraph.plans import (
    batches,
    database_load,
    feed_merge,
    file_loads,
    graph_build,
    raw_load,
    release,
    repair,
    review,
    serving,
    typed_load,
)
from claimgraph.profiling import profile
from claimgraph.runs import ledger, reports
from claimgraph.runs.recording import RunLog
from claimgraph.schema import (
    FEED_SCHEMA,
    KEY_COLUMN_BY_KIND,
    LEDGER_SCHEMA,
    TABLE_SCHEMAS,
)
from claimgraph.search.text import FactSheetIndex
from claimgraph.session import build_session
from claimgraph.sources import tsv
from claimgraph.sources.database import Connection, DatabaseTable
from claimgraph.sources.landing import list_folder_files
from claimgraph.sources.parquet_files import describe_files
from claimgraph.sources.tables import (
    select_claim_columns,
    create_literal_df,
    read_table,
    scan_source,
)
from claimgraph.sources.warehouse import Warehouse
from claimgraph.streaming import alerts, ingest, spending
from claimgraph.streaming.runtime import StreamRunner, read_file_stream

logger = logging.getLogger("claimgraph")

Arguments = argparse.Namespace

# Each streaming job with the schema of its files and, if it has one, the table that it compares them with.
_STREAMING_JOBS = {
    "feed-ingest": (ingest.start_feed_ingest, FEED_SCHEMA, None),
    "daily-volume": (ingest.start_daily_volume, FEED_SCHEMA, None),
    "load-monitor": (ingest.start_load_monitor, LEDGER_SCHEMA, None),
    "procedure-spending": (spending.start_procedure_spending, FEED_SCHEMA, None),
    "watchlist-alerts": (alerts.start_watchlist_alerts, FEED_SCHEMA, "watchlist"),
    "price-alerts": (alerts.start_price_alerts, FEED_SCHEMA, "claims history"),
    "new-pairs": (alerts.start_new_pairs, FEED_SCHEMA, "claims history"),
}

_POSITIONAL_ARG_HELP = {
    "source": "Parquet file or folder of claims",
    "warehouse": "folder that holds the tables",
    "landing": "folder of landed files",
    "manifest": "Parquet table of file_path and pinned_sha256",
    "target": "folder to write to",
    "feed": "Parquet file or folder of claim records",
    "lines": "Parquet table of line_id and line_text",
    "requests": "Parquet table of lookup requests",
    "folder": "folder to read",
    "question": "a question in plain words",
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        outcome = arguments.command(build_session(master=arguments.master), arguments)
        if isinstance(outcome, DataFrame) and arguments.output:
            outcome.write.parquet(arguments.output)
        elif isinstance(outcome, DataFrame):
            outcome.show(arguments.show, truncate=False)
        elif outcome is not None:
            print(json.dumps(outcome, indent=2, default=asdict))
    except Exception as failure:
        logger.error(
            "%s: %s", type(failure).__name__, failure, exc_info=arguments.traceback
        )
        return 1
    return 0


def _profile(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show a claims source's columns, size, key cardinalities and month range."""
    source = scan_source(spark, arguments.source)
    print(profile.describe_columns(source))
    return profile.source_profile(source)


def _describe_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show the size, rows and schema of every file in a folder."""
    return describe_files(list_folder_files(spark, arguments.folder))


def _verify(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Check landed files against a manifest and copy the good ones to a target folder."""
    files, manifest = _read_landing_and_manifest(spark, arguments)
    verdicts = file_loads.verify_and_publish(
        files, manifest, arguments.target, _warehouse(spark, arguments)
    )
    return verdicts.groupBy("status").count()


def _load_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Load the usable files of a landing folder into one table."""
    return file_loads.load_files(
        *_read_landing_and_manifest(spark, arguments), _warehouse(spark, arguments)
    )


def _load(spark: SparkSession, arguments: Arguments) -> object:
    """Replace the claims table with a source, in one pass."""
    return raw_load.load_raw(
        arguments.source,
        _warehouse(spark, arguments),
        raw_load.raw_claims_table(arguments.table),
    )


def _load_batched(spark: SparkSession, arguments: Arguments) -> object:
    """Reload the typed claims table in restartable batches."""

    def report(progress: dict) -> None:
        logger.info(
            "batch %(batch_no)d: %(rows_loaded)d of %(total_rows)d rows, %(pct_complete).2f%%",
            progress,
        )

    warehouse = _warehouse(spark, arguments)
    return typed_load.load_in_batches(
        arguments.source, warehouse, arguments.batch_rows, arguments.resume, report
    )


def _load_database(spark: SparkSession, arguments: Arguments) -> object:
    """Reload a table of a relational database, and with --graph the four graph tables beside it."""
    connection = (
        Connection(arguments.url) if arguments.url else Connection.from_session(spark)
    )
    if connection is None:
        raise ValueError(
            "name the database with --url or the setting spark.claimgraph.jdbc.url"
        )
    target = DatabaseTable(spark, connection, arguments.table)
    load = (
        database_load.load_database_with_graph
        if arguments.graph
        else database_load.load_database
    )
    return load(
        arguments.source, target, _warehouse(spark, arguments), arguments.batch_rows
    )


def _repair(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Mend the spelling of NPIs, codes and months, and quarantine the claims that cannot be mended."""
    warehouse = _warehouse(spark, arguments)
    tables = repair.REPAIRED_CLAIMS, repair.QUARANTINED_CLAIMS
    repair.repair_and_store_claims(
        select_claim_columns(
            raw_load.open_source(warehouse, arguments.source, *tables)
        ),
        warehouse,
    )
    return repair.read_repair_results(warehouse).groupBy("status").count()


def _build_graph(spark: SparkSession, arguments: Arguments) -> object:
    """Rebuild the four graph tables from a stored claims table."""
    return graph_build.build_graph(
        raw_load.raw_claims_table(arguments.table), _warehouse(spark, arguments)
    )


def _check_graph(spark: SparkSession, arguments: Arguments) -> object:
    """Check the stored graph's keys and endpoints, and fail if a rule is broken."""
    violations = dict(
        count_constraint_violations(
            graph_build.stored_graph(_warehouse(spark, arguments))
        ).collect()
    )
    if any(violations.values()):
        raise ValueError(f"the stored graph breaks its rules: {violations}")
    return violations


def _release(spark: SparkSession, arguments: Arguments) -> object:
    """Verify a landing folder, load the raw and typed tables and build the graph."""
    return release.ingest_release(
        *_read_landing_and_manifest(spark, arguments), _warehouse(spark, arguments)
    )


def _merge_feed(spark: SparkSession, arguments: Arguments) -> None:
    """Merge claim records into the current claims, and into the graph if one is stored."""
    warehouse = _warehouse(spark, arguments)
    feed = spark.read.schema(FEED_SCHEMA).parquet(arguments.feed)
    if arguments.rebase or not warehouse.exists(feed_merge.CURRENT_CLAIMS):
        feed_merge.initialize_current_claims(
            select_claim_columns(warehouse.read(raw_load.RAW_CLAIMS)), warehouse
        )
    feed_merge.merge_feed(feed, warehouse)
    if all(map(warehouse.exists, graph_build.GRAPH_TABLES)):
        graph_build.refresh_graph(
            warehouse, warehouse.read(feed_merge.CURRENT_CLAIMS), feed
        )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Fold the changes of earlier merges into the current claims and the edge tables."""
    for table in (
        feed_merge.CURRENT_CLAIMS,
        graph_build.BILLED_FOR,
        graph_build.REFERRED_TO,
    ):
        _warehouse(spark, arguments).compact(table)


def _review(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Go from a claims source to the stored fraud-review table."""
    return review.build_review_table(arguments.source, _warehouse(spark, arguments))


def _lookup(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Fetch the stored claims of one biller, servicer or procedure."""
    claims = _warehouse(spark, arguments).read(
        raw_load.raw_claims_table(arguments.table)
    )
    return find_requested_claims(claims, _build_lookup_request(spark, arguments)).drop(
        "request_id"
    )


def _neighbors(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Take one hop over the stored graph from one biller, servicer or procedure."""
    graph = graph_build.stored_graph(_warehouse(spark, arguments))
    return get_one_hop_neighbors(
        graph, Requests(_build_lookup_request(spark, arguments))
    ).drop("request_id")


def _store_for_lookups(spark: SparkSession, arguments: Arguments) -> object:
    """Store the typed claims and their graph, arranged for the answer command."""
    return serving.build_serving_tables(arguments.source, _warehouse(spark, arguments))


def _answer(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Answer lookup requests from the stored typed claims and graph."""
    return serving.serve_lookup_requests(
        spark.read.parquet(arguments.requests), _warehouse(spark, arguments)
    )


def _export_tsv(spark: SparkSession, arguments: Arguments) -> None:
    """Export claims as tab-separated text, replacing an earlier export."""
    tsv.write_tsv(
        select_claim_columns(scan_source(spark, arguments.source)), arguments.target
    )


def _import_tsv(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Import tab-separated lines, quarantining the bad ones."""
    outcomes = file_loads.import_lines(
        spark.read.parquet(arguments.lines), _warehouse(spark, arguments)
    )
    return outcomes.groupBy("status").count()


def _runs(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Compare the successful runs recorded in a warehouse."""
    return reports.comparison(RunLog(_warehouse(spark, arguments)).documents()).orderBy(
        "run_id"
    )


def _progress(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show the progress of a warehouse's batched loads, latest batch first."""
    entries = batches.BatchLedger.entries(_warehouse(spark, arguments))
    return ledger.progress(entries).orderBy("run_id", "batch_no", ascending=False)


def _disk_usage(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Show the size of each table of a warehouse, or each release of a landing folder."""
    return profile.disk_usage(list_folder_files(spark, arguments.folder)).orderBy(
        "dataset"
    )


def _search(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Find the providers of a data folder whose fact sheets best answer a question."""
    names = "provider_claims", "procedure_catalog", "review_glossary"
    index = FactSheetIndex(
        *(read_table(spark, arguments.folder, name) for name in names)
    )
    question = create_literal_df(
        spark, [(1, arguments.question)], TABLE_SCHEMAS["review_questions"]
    )
    return index.search(question).drop("question_id").orderBy("rank")


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    start, schema, compared_with = _STREAMING_JOBS[arguments.job]
    if compared_with and not arguments.against:
        raise ValueError(
            f"{arguments.job} needs --against, the path of the {compared_with}"
        )
    static = [spark.read.parquet(arguments.against)] if compared_with else []
    runner = StreamRunner(_warehouse(spark, arguments), arguments.every)
    arrivals = read_file_stream(
        spark, arguments.folder, schema, arguments.files_per_batch
    )
    start(arrivals, runner, *static).awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    return get_all_queries()[arguments.name](spark, arguments.folder)


def _warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.database)


def _build_lookup_request(spark: SparkSession, arguments: Arguments) -> DataFrame:
    request = (
        1,
        arguments.kind,
        arguments.key,
        arguments.from_month,
        arguments.to_month,
    )
    return create_literal_df(spark, [request], TABLE_SCHEMAS["lookup_requests"])


def _read_landing_and_manifest(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, DataFrame]:
    return list_folder_files(spark, arguments.landing), spark.read.parquet(
        arguments.manifest
    )


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument(
        "--database",
        help="catalog database in which to register the warehouse's tables",
    )
    common.add_argument(
        "--output",
        help="write resulting rows to this new Parquet folder instead of showing them",
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many resulting rows to show",
    )
    common.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )
    parser = argparse.ArgumentParser(prog="claimgraph", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *positionals: str, **options: object
    ) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name,
            parents=[common],
            help=command.__doc__,
            description=command.__doc__,
            **options,
        )
        added.set_defaults(command=command)
        for positional in positionals:
            added.add_argument(positional, help=_POSITIONAL_ARG_HELP[positional])
        return added

    add(_profile, "source")
    add(_describe_files, "folder")
    add(_verify, "landing", "manifest", "target", "warehouse")
    add(_load_files, "landing", "manifest", "warehouse")
    load = add(_load, "source", "warehouse")
    batched = add(_load_batched, "source", "warehouse")
    batched.add_argument(
        "--resume",
        action="store_true",
        help="go on with a stopped load instead of starting anew",
    )
    database = add(_load_database, "source", "warehouse")
    database.add_argument(
        "--url",
        help="JDBC URL; keep credentials in the spark.claimgraph.jdbc.* settings instead",
    )
    database.add_argument(
        "--graph", action="store_true", help="also replace the database's graph tables"
    )
    for loader in (batched, database):
        loader.add_argument(
            "--batch-rows",
            type=int,
            default=batches.DEFAULT_BATCH_ROWS,
            help="source rows per batch",
        )
    add(_repair, "source", "warehouse")
    graph = add(_build_graph, "warehouse")
    add(_check_graph, "warehouse")
    add(_release, "landing", "manifest", "warehouse")
    merge = add(_merge_feed, "feed", "warehouse")
    merge.add_argument(
        "--rebase",
        action="store_true",
        help="first start afresh from the stored claims table",
    )
    add(_compact, "warehouse")
    add(_review, "source", "warehouse")
    lookup = add(_lookup, "warehouse")
    for asking in (lookup, add(_neighbors, "warehouse")):
        asking.add_argument("kind", choices=KEY_COLUMN_BY_KIND)
        asking.add_argument("key", help="an NPI or a procedure code")
        asking.add_argument("--from-month")
        asking.add_argument("--to-month")
    add(_store_for_lookups, "source", "warehouse")
    add(_answer, "requests", "warehouse")
    for command_parser in (load, database, graph, lookup):
        command_parser.add_argument(
            "--table", default=raw_load.RAW_CLAIMS.name, help="name of the claims table"
        )
    add(_export_tsv, "source", "target")
    add(_import_tsv, "lines", "warehouse")
    add(_runs, "warehouse")
    add(_progress, "warehouse")
    add(_disk_usage, "folder")
    add(_search, "folder", "question")

    stream = add(_stream, "folder", "warehouse")
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--against", help="Parquet watchlist or claims history, for the alert jobs"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of just catching up",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    queries = get_all_queries()
    listing = "queries:\n" + "\n".join(
        f"  {name:32}{query.__doc__}" for name, query in queries.items()
    )
    query = add(
        _query,
        "folder",
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    return parser
