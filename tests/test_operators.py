"""Tests comparing the generic operators with plain Python, on both the small-data and skewed-key code paths."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimgraph.operators import lookup
from claimgraph.operators.iteration import iterate
from claimgraph.operators.joins import FanOutTable, lookup_join, salted_join
from claimgraph.operators.overlap import find_similar_sets
from claimgraph.operators.quantiles import exact_quantiles
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.operators.running import with_preceding_sums
from claimgraph.schema import TABLE_SCHEMAS
from claimgraph.sources.tables import read_claims
from tests.support import assert_same_rows, make_df, get_physical_plan


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    samplers = [
        lambda: rng.gauss(0, 50),
        lambda: 7.0,
        lambda: 7 + rng.random() / 1e6,
        lambda: 0.0,
    ]
    return [
        (rng.choice(["hot"] * 6 + ["cold", None]), position, rng.choice(samplers)())
        for position in range(400)
    ] + [("one", 400, 3.0)]


@pytest.mark.parametrize("group", [["key"], []])
def test_with_preceding_sums(spark, any_size, values, group):
    df = make_df(spark, values, "key string, at bigint, value double")
    result_df = with_preceding_sums(
        df, group, [F.desc("at")], earlier=F.lit(1), total=F.col("at")
    )
    expected = []
    for key, position, value in values:
        preceding = [
            other[1]
            for other in values
            if other[1] > position and (not group or other[0] == key)
        ]
        expected.append((key, position, value, len(preceding), sum(preceding)))
    assert_same_rows(result_df, expected)


def test_exact_quantiles(spark, any_size, values):
    probabilities = {"low": 0, "q": 0.1, "mid": 0.5, "dense": 0.77, "high": 1}
    df = make_df(
        spark, [*values, ("hot", 0, None)], "key string, at bigint, value double"
    )
    groups = defaultdict(list)
    for key, _, value in values:
        groups[key].append(value)
    expected = [
        (
            key,
            len(group_values),
            *np.quantile(group_values, list(probabilities.values())).tolist(),
        )
        for key, group_values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", probabilities, "size"), expected
    )


def test_fan_out_distributes_hot_key_across_partitions(spark, as_if_huge):
    edges = [("hub", target) for target in range(100)] + [("leaf", 0)]
    fan_out_table = FanOutTable(
        make_df(spark, edges, "key string, target bigint"), "key"
    )
    joined_df = fan_out_table.expand(
        make_df(
            spark,
            [("hub", 1), ("hub", 2), ("leaf", 3), ("none", 4)],
            "key string, probe bigint",
        )
    )
    assert_same_rows(
        joined_df,
        [("hub", probe, target) for probe in (1, 2) for target in range(100)]
        + [("leaf", 3, 0)],
    )
    assert (
        joined_df.where("key = 'hub'").select(F.spark_partition_id()).distinct().count()
        > 1
    )
    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("min_jaccard", "min_shared"), [(0.25, 3), (0.6, 1), (1 / 3, 2)]
)
def test_find_similar_sets(spark, min_jaccard, min_shared):
    rng = random.Random(5)
    sets = {
        f"s{i:02d}": {"common"}
        | {f"i{int(rng.expovariate(0.12))}" for _ in range(rng.randrange(14))}
        for i in range(70)
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared, jaccard)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b])) >= min_shared
        and (jaccard := shared / len(sets[a] | sets[b])) >= min_jaccard
    ]
    members_df = make_df(
        spark,
        [(owner, item) for owner in sets for item in sets[owner]],
        "owner string, item string",
    )
    assert expected
    assert_same_rows(find_similar_sets(members_df, min_jaccard, min_shared), expected)


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        top_k_per_group(
            read_claims(spark, sample_dir), ["hcpcs_code"], ["total_paid"], 3
        )
    )
    assert "row_number(), 3, Partial" in plan


def test_iterate_stops_on_max_steps_or_condition(spark):
    def halve(state_df):
        return state_df.selectExpr("id DIV 2 AS id")

    initial_df = spark.range(1000, 1001)
    assert iterate(initial_df, halve, max_steps=7, steps_per_write=3).first().id == 7
    assert iterate(initial_df, halve, while_any=F.col("id") > 0).first().id == 0


def test_lookup_returns_same_rows_with_and_without_key_pushdown(
    spark, awkward_dir, monkeypatch
):
    requests_df = make_df(
        spark,
        [(1, "billing", "P01", None, None), (2, "procedure", "C3", "2022", None)],
        TABLE_SCHEMAS["lookup_requests"],
    )
    pushdown_df = lookup.find_requested_claims(
        read_claims(spark, awkward_dir), requests_df
    )
    assert "EqualTo(billing_provider_npi_num,P01)" in get_physical_plan(pushdown_df)
    monkeypatch.setattr(lookup, "MAX_PUSHED_KEYS", 1)
    assert_same_rows(
        lookup.find_requested_claims(read_claims(spark, awkward_dir), requests_df),
        pushdown_df,
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_huge, values):
    df = make_df(spark, values, "key string, at bigint, value double")
    names_by_key = {"hot": "H", "one": "O", None: "N"}
    joined_df = lookup_join(
        df,
        make_df(spark, list(names_by_key.items()), "key string, name string"),
        "key",
        how="left",
    )
    joined_rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_same_rows(
        [row[:-1] for row in joined_rows],
        [(*row, row[0] and names_by_key.get(row[0])) for row in values],
    )
    assert len({row.task for row in joined_rows if row.key == "hot"}) == 3


def test_salted_join_distributes_duplicate_rows_with_struct_key_and_map_column(
    spark, as_if_huge
):
    ids_df = spark.range(400, numPartitions=20)
    skewed_df = ids_df.selectExpr(
        "struct(if(id = 0, 'cold', 'hot') AS name) AS key", "map(1, 2) AS tags"
    )
    lookup_df = spark.range(1).selectExpr(
        "struct('hot' AS name) AS key", "array(struct(7 AS mark)) AS marks"
    )
    joined_rows = (
        salted_join(skewed_df, lookup_df, "key", how="left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    actual = sorted(
        (row.key.name, row.tags[1], row.marks and row.marks[0].mark)
        for row in joined_rows
    )
    assert actual == [("cold", 2, None), *[("hot", 2, 7)] * 399]
    assert len({row.task for row in joined_rows if row.key.name == "hot"}) == 3
