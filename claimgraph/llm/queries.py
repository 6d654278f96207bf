"""Queries that run the corpus operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgraph.llm import (
    bpe,
    chat,
    decontamination,
    language_model,
    licences,
    near_duplicates,
    personal_data,
    quality,
)
from claimgraph.llm.corpus import in_fold
from claimgraph.llm.inner_product_search import quantise_embedding, top_inner_products
from claimgraph.llm.tables import read_corpus_table, get_tokenizer_path
from claimgraph.llm.token_store import read_token_store, write_token_store
from claimgraph.scratch import create_scratch_folder

QUALITY_THRESHOLD = 0.3
STORE_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained with one of five folds held out."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarise the matching items."""
    overlap = decontamination.find_benchmark_overlap(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a hidden Markov model trained on six of seven folds."""
    return language_model.score_with_hmm(
        read_corpus_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a range-coded token store, read it back and summarise each document's tokens."""
    store_dir = create_scratch_folder(spark, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(STORE_TOKENIZER),
        store_dir,
    )
    return read_token_store(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive category."""
    return licences.scan_licences(read_corpus_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise personal data per document: counts and a digest of the regex-matched spans, and a list of all spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    kind_counts = [
        (F.size(base_spans) - F.size(F.array_remove(base_spans["kind"], kind)))
        .cast("bigint")
        .alias(f"n_{kind}")
        for kind in personal_data.SEED_KINDS
    ]
    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *kind_counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, with vectors quantised to steps of 1/256."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_embedding(F.col("embedding"), 256).alias("vector")
    )
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def maximal_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations that are not a prefix of another as ChatML, with their training spans."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.similarity_components(docs, shingle_words=3, threshold=0.9)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's multilingual BPE token ids and of the decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    decoded = bpe.encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), ranks
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", "n_tokens", *digests)
