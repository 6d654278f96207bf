"""Data skew tests: rows sharing a hot id, or a null id and one text, are spread over tasks without changing results."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimgraph.llm import language_model, near_duplicates, personal_data, token_store
from claimgraph.llm.corpus import assign_hash_blocks, select_id_and_text
from claimgraph.llm.quality import train_quality_model
from claimgraph.llm.queries import STORE_TOKENIZER
from claimgraph.llm.tables import get_tokenizer_path
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_text, split_words
from tests.support import make_df, get_physical_plan

PART_BYTES = 20_000
UNIQUE_ID_ROWS = [(number, make_text(number, 12)) for number in range(10, 40)]
SKEWED_ID_ROWS = [
    *UNIQUE_ID_ROWS,
    *[(1, make_text(10, 12))] * 2100,
    *[(None, make_text(2, 12))] * 600,
    *[(3, f"{make_text(11, 12)}{' more' * (number % 7)}") for number in range(600)],
    (3, None),
]


@pytest.fixture(scope="module")
def docs(spark):
    return make_df(spark, SKEWED_ID_ROWS, DOCUMENTS_SCHEMA)


def test_hash_blocks_are_balanced_and_preserve_all_rows(docs, any_size):
    blocked_df, block_count = assign_hash_blocks(select_id_and_text(docs), PART_BYTES)
    actual = blocked_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(SKEWED_ID_ROWS)
    assert (
        max(Counter(row.block for row in actual).values())
        < 1.5 * len(SKEWED_ID_ROWS) / block_count
    )


def test_language_model_counts_and_scores_every_duplicate(docs, monkeypatch):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", PART_BYTES)
    scored = language_model.score_with_hmm(
        docs, F.lit(False), states=2, iterations=1
    ).collect()
    lengths = [(doc_id, len(split_words(text)) + 1) for doc_id, text in SKEWED_ID_ROWS]
    assert Counter((row.doc_id, row.n_known) for row in scored) == Counter(lengths)
    assert {row.train_tokens for row in scored} == {
        sum(length for _, length in lengths)
    }


def test_similarity_join_uses_min_text_for_skewed_id(docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_BYTES", PART_BYTES)
    actual = near_duplicates.similarity_components(docs).collect()
    component_by_id = {1: 1, 10: 1, 3: 3, 11: 3}
    assert sorted(map(tuple, actual)) == [
        (doc_id, 8, component_by_id.get(doc_id, doc_id), int(doc_id in component_by_id))
        for doc_id in (1, 3, *dict(UNIQUE_ID_ROWS))
    ]


def test_drop_near_duplicates_deduplicates_skewed_id_before_join(docs, as_if_huge):
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    plan = get_physical_plan(deduplicated_df)
    assert plan.index("LeftAnti") < plan.index("WindowGroupLimit")
    expected = [
        (1, make_text(10, 12)),
        (3, make_text(11, 12)),
        *UNIQUE_ID_ROWS[2:],
        *[(None, make_text(2, 12))] * 600,
    ]
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(expected)


def test_drop_near_duplicates_does_not_shuffle_text_when_ids_are_unique(spark):
    deduplicated_df = near_duplicates.drop_near_duplicates(
        make_df(spark, [*UNIQUE_ID_ROWS, (99, make_text(10, 12))], DOCUMENTS_SCHEMA)
    )
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert sorted(map(tuple, deduplicated_df.collect())) == UNIQUE_ID_ROWS


def test_redaction_spreads_duplicate_rows_across_tasks(spark, as_if_huge):
    range_df = spark.range(400, numPartitions=20)
    # The email address is fictitious.
    duplicates_df = range_df.selectExpr(
        "1L AS doc_id", "'write to a@b.example' AS text", "map(1, 2) AS tags"
    )
    redacted = (
        personal_data.redact_personal_data(duplicates_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert [row[:3] for row in redacted] == [(1, "write to <EMAIL>", {1: 2})] * 400
    assert len({row.task for row in redacted}) == 3
    assert [
        len(row.spans)
        for row in personal_data.find_personal_data(duplicates_df).collect()
    ] == [1] * 400


def test_token_store_splits_skewed_id_across_tasks_and_preserves_order(
    spark, docs, monkeypatch, tmp_path
):
    monkeypatch.setattr(token_store, "_PART_BYTES", PART_BYTES)
    store_path = str(tmp_path / "tokens")
    token_store.write_token_store(docs, get_tokenizer_path(STORE_TOKENIZER), store_path)
    assert (
        spark.read.parquet(store_path)
        .where("1 IN (first_doc_id, last_doc_id)")
        .select("part")
        .distinct()
        .count()
        > 3
    )

    stored = sorted(
        token_store.read_token_store(spark, store_path).collect(),
        key=lambda row: row.start,
    )
    assert [row.doc_id or 0 for row in stored] == sorted(
        doc_id or 0 for doc_id, _ in SKEWED_ID_ROWS
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]


def test_classifier_training_ignores_duplicate_rows(spark):
    labels = make_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id, _ in UNIQUE_ID_ROWS],
        "doc_id bigint, quality int",
    )
    baseline_weights, weights_with_duplicates = (
        train_quality_model(
            make_df(spark, rows, DOCUMENTS_SCHEMA), labels, epochs=1
        ).weights
        for rows in (UNIQUE_ID_ROWS, UNIQUE_ID_ROWS + UNIQUE_ID_ROWS[:1] * 500)
    )
    assert baseline_weights.any()
    np.testing.assert_allclose(weights_with_duplicates, baseline_weights, rtol=1e-6)
