import numpy as np
import pytest

import corpus_pipeline
from claimgraph.llm.bpe import TreeDecoder, read_ranks
from claimgraph.llm.queries import MULTILINGUAL_RANKS
from claimgraph.llm.tables import get_tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, make_text


def write_corpus(spark, data_dir, rows, labels=(), benchmark_items=()):
    docs_df = documents(spark, rows).selectExpr(
        "*", "'en' AS lang", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(list(labels), "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        list(benchmark_items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_handles_its_target_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    clean = {100 + n: make_text(n, 120) for n in range(60)}
    low_quality = {
        200 + n: make_text(n, 40).upper().replace(" ", "!! ") for n in range(20)
    }
    # The email address is synthetic.
    cases = {
        300: clean[100],
        301: clean[101] + " bcd",
        302: f"{make_text(70, 50)} {make_text(71, 15)}",
        303: f"{make_text(72, 90)} a@b.example",
    }
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in clean | low_quality if doc_id % 4
    ]
    docs_df = write_corpus(
        spark,
        tmp_path,
        (clean | low_quality | cases).items(),
        labels,
        [(1, make_text(71, 15))],
    )
    decontaminated = {302: f"{make_text(70, 50)} [REMOVED]"}
    expected_by_stage = [
        cases,
        {302: cases[302], 303: cases[303]},
        decontaminated | {303: cases[303]},
        decontaminated | {303: f"{make_text(72, 90)} <EMAIL>"},
    ]

    for (name, stage), expected_cases in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df, input_schema = spark.read.parquet(str(tmp_path / name)), docs_df.schema
        assert docs_df.schema == input_schema
        expected = [
            (doc_id, text, len(text))
            for doc_id, text in (clean | expected_cases).items()
        ]
        assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == expected

    decoder = TreeDecoder(read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS)))
    encoded_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert {
        row.doc_id: decoder.decode(np.frombuffer(row.ids, "<u4")).decode()
        for row in encoded_rows
    } == clean | expected_by_stage[-1]


@pytest.mark.parametrize(
    "rows, kept",
    [(make_edge_case_rows(), [0, 1, 2, 3, 5, 6, 7, 8, None]), ([], [])],
    ids=["odd", "empty"],
)
def test_pipeline_end_to_end(spark, tmp_path, rows, kept):
    write_corpus(spark, tmp_path, rows)
    assert (
        sorted(
            (row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()),
            key=str,
        )
        == kept
    )
