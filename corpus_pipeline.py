"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the labels and the benchmark.
All stages except the last preserve the input schema and keep ``n_chars`` up to date.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.llm.bpe import encode_and_decode, read_ranks
from claimgraph.llm.decontamination import remove_benchmark_overlap
from claimgraph.llm.near_duplicates import drop_near_duplicates
from claimgraph.llm.personal_data import redact_personal_data
from claimgraph.llm.quality import filter_by_quality, train_quality_model
from claimgraph.llm.queries import MULTILINGUAL_RANKS, QUALITY_THRESHOLD
from claimgraph.llm.tables import read_corpus_table, get_tokenizer_path
from claimgraph.scratch import run_with_cleanup
from claimgraph.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop every document it rejects."""
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, model, QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that overlap with the benchmark."""
    return _recompute_char_counts(
        remove_benchmark_overlap(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data (PII) with a placeholder for its entity type."""
    return _recompute_char_counts(redact_personal_data(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE token ids and the SHA-256 of the decoded text for round-trip verification."""
    decoded = encode_and_decode(
        docs, read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    )
    return decoded.select(
        "doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    snapshot = None
    for _, stage in STAGES:
        previous_snapshot = snapshot
        snapshot = run_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        docs = snapshot.rows
        if previous_snapshot:
            previous_snapshot.folder.remove()
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.folder).write.parquet(
        arguments.output
    )
