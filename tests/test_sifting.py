"""Test that joins against key sets too large to broadcast avoid shuffling non-matching rows."""

from claimgraph.operators.sifting import semi_join_keys, anti_join_keys
from claimgraph.session import MAX_GROUP_ROWS_KEY, settings_applied
from claimgraph.sources.warehouse import Partitioning, Table
from tests.support import assert_same_rows, make_df, stage_metrics


def test_semi_and_anti_joins_are_exact_for_null_empty_and_duplicate_keys(
    spark, as_if_huge
):
    rows = [(str(i), "x") for i in range(20_000)] + [
        (None, "x"),
        ("x", None),
        ("", None),
        (None, None),
    ] * 2
    keys = {*rows[:20_000:40], (None, "x"), (None, None), ("absent", "x")}
    df, keys_df = (
        make_df(spark, values, "a string, b string")
        for values in (rows, [*keys, *keys])
    )
    with stage_metrics(spark) as get_metric:
        assert_same_rows(
            semi_join_keys(df, keys_df), [row for row in rows if row in keys]
        )
        assert_same_rows(
            anti_join_keys(df, keys_df), [row for row in rows if row not in keys]
        )
        assert sum(get_metric("shuffleWriteRecords")) < len(rows) / 4


def test_semi_join_matches_keys_of_narrower_type(spark):
    with settings_applied(spark, {MAX_GROUP_ROWS_KEY: "4"}):
        assert (
            semi_join_keys(
                spark.range(100), spark.range(10).selectExpr("int(id) AS id")
            ).count()
            == 10
        )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(
    spark, as_if_huge, warehouse
):
    table = Table(
        "notes",
        "key bigint, value bigint",
        Partitioning.by_hash("key", 2),
        keys=("key",),
    )
    warehouse.replace(table, spark.range(20_000).selectExpr("id AS key", "0L AS value"))
    warehouse.upsert(
        table, spark.range(19_900, 20_100).selectExpr("id AS key", "1L AS value")
    )
    with stage_metrics(spark) as get_metric:
        assert warehouse.read(table).selectExpr("count(*)", "sum(value)").collect() == [
            (20_100, 200)
        ]
        assert sum(get_metric("shuffleWriteRecords")) < 2000
