import time
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from claimgraph.llm import queries
from claimgraph.llm.quality import (
    FtrlOptimizer,
    NgramFeatures,
    QualityModel,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
SMALL_MODEL_PARAMS = {"features": NgramFeatures(bits=12), "shards": 2, "epochs": 2}


def test_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, sample_dir).collect()
    }
    assert len(scores) == len(read_stored_rows(sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    labels = read_stored_rows(sample_dir, "labels", ("doc_id", "quality"))
    for target in (0, 1):
        is_correct = [
            scores[key].predicted == target
            for key, label in labels
            if label == target and scores[key].held_out
        ]
        assert np.mean(is_correct) >= 0.9


def test_batch_size_one_matches_published_ftrl_update():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.01, l2=0.1, examples_per_step=1)
    state = np.zeros((2, 3))
    examples = [({0: 1.0, 1: 0.5}, 1), ({0: 1.0, 2: 2.0}, 0), ({1: 1.0, 2: 0.25}, 1)]
    z, n = [0.0] * 3, [0.0] * 3
    for inputs, label in examples:
        w = {
            i: (
                0
                if abs(z[i]) <= 0.01
                else -(z[i] - np.sign(z[i]) * 0.01) / ((1 + n[i] ** 0.5) / 0.5 + 0.1)
            )
            for i in inputs
        }
        error = 1 / (1 + np.exp(-sum(w[i] * x for i, x in inputs.items()))) - label
        for i, x in inputs.items():
            z[i] += (
                error * x
                - ((n[i] + (error * x) ** 2) ** 0.5 - n[i] ** 0.5) / 0.5 * w[i]
            )
            n[i] += (error * x) ** 2
    sparse_rows = (
        np.array([0, 1, 0, 2, 1, 2]),
        np.array([1, 0.5, 1, 2, 1, 0.25]),
        np.array([0, 2, 4, 6]),
    )
    optimizer.learn(state, sparse_rows, np.array([1, 0, 1]))
    assert state == pytest.approx(np.array([z, n]))


def test_scores_match_training_features_regardless_of_batching():
    features = NgramFeatures(bits=8, order=3)
    texts = ["a b b c!", None, "c", "c d a b", ""]
    model = QualityModel(features, np.random.default_rng(0).normal(size=256))
    columns, values, offsets = features.sparse_rows(pa.array(texts))
    expected = 1 / (
        1 + np.exp(-np.add.reduceat(model.weights[columns] * values, offsets[:-1]))
    )
    assert [
        model.probabilities(pa.array([text], pa.string()))[0] for text in texts
    ] == pytest.approx(expected)


def test_edge_case_rows_and_labels(spark):
    rows = make_edge_case_rows() + [
        (100 + n, make_text(n, 40) if n % 2 else "$$$ buy !!! " * 9) for n in range(60)
    ]
    labels = [(100 + n, n % 2) for n in range(60)] + [
        (None, 1),
        (0, 1),
        (1, None),
        (101, 1),
        (999, 0),
    ]
    docs_df = documents(spark, rows)
    model = train_quality_model(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), **SMALL_MODEL_PARAMS
    )
    scores = score_quality(docs_df, model).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 for row in scores)
    assert scores[0].score == scores[1].score == scores[2].score
    assert all((row.score > 0.5) == bool(row.doc_id % 2) for row in scores[-60:])

    filtered_df = filter_by_quality(docs_df, model, 0.5)
    assert filtered_df.schema == docs_df.schema
    assert [row.doc_id for row in filtered_df.collect()] == [
        row.doc_id for row in scores if row.score >= 0.5
    ]

    retrained_model = train_quality_model(
        docs_df.repartition(5),
        spark.createDataFrame(labels[::-1], LABELS_SCHEMA),
        **SMALL_MODEL_PARAMS
    )
    assert retrained_model.weights == pytest.approx(model.weights, abs=1e-6)


def test_shuffle_files_do_not_accumulate_across_epochs(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    rows = [(n, make_text(n, 1000)) for n in range(100)]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(100)], LABELS_SCHEMA)
    train_quality_model(documents(spark, rows), labels_df, **SMALL_MODEL_PARAMS)
    # Spark deletes shuffle files asynchronously.
    time.sleep(1)
    assert (
        sum(path.stat().st_size for path in list_shuffle_files() - existing_files)
        < sum(len(text) for _, text in rows) / 10
    )


def test_empty_training_set_scores_one_half(spark):
    model = train_quality_model(
        documents(spark, []),
        spark.createDataFrame([], LABELS_SCHEMA),
        **SMALL_MODEL_PARAMS
    )
    assert score_quality(documents(spark, [(1, "text")]), model).collect() == [(1, 0.5)]
    assert score_quality(documents(spark, []), model).collect() == []
