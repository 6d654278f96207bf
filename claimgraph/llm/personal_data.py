"""Detect personal data (PII) by bootstrapping from seed entities, using only DataFrame operations.

Fixed regexes find the *seeds*: email addresses, IP addresses, card numbers and international phone numbers. The words
adjacent to seeds become context *patterns*. Confidence is propagated iteratively over the bipartite graph of patterns
and identifiers (Agichtein and Gravano, 2000), so a context such as "call me at" can identify phone numbers in formats
that the regexes do not cover.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimgraph.llm.corpus import (
    evaluate_once,
    select_id_and_text,
    max_rows_per_id,
    pack_other_columns,
    replace_spans,
    unpack_other_columns,
)
from claimgraph.operators.joins import lookup_join, salted_join
from claimgraph.scratch import materialize, create_snapshot

_CANDIDATE = "candidate"
_CONTEXT_CHARACTERS = 64
_MAX_BROADCAST_PHRASES = 2_000_000
_WORD_SEPARATOR_PATTERN = r"\P{L}+"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), passes_luhn
    ).otherwise(False)


class SeedKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear-time and prevent
# stack overflows on long inputs.
SEED_KINDS = {
    "email": SeedKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": SeedKind(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets),
    "card": SeedKind(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": SeedKind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
}

# Candidate identifiers: a token containing a digit or "@", plus any digit groups that follow it.
_CANDIDATE_KIND = SeedKind(
    r"(?<![\w@./+-])\(?(?=[A-Za-z_./+-]*+[0-9@])[@+]?\w++(?:[@./+-]\w++|(?<=[0-9])\)? \(?[0-9]++)*+",
    lambda match: F.length(match) >= 6,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for confidence propagation.

    A pattern's confidence for a kind is the summed confidence of adjacent mentions of that kind, divided by the
    pattern's corpus frequency plus one, so common words never qualify. A pattern is trusted if its confidence is at
    least ``min_confidence`` and at least ``min_instances`` distinct entities support it. An identifier's confidence is
    the noisy-OR of the best trusted pattern on each side. ``iterations`` is the maximum number of pattern hops from a
    seed to a discovered identifier.
    """

    iterations: int = 3
    min_confidence: float = 0.5
    min_instances: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id`` and the detected personal data ``spans`` for each input row.

    Each span has ``kind``, ``start`` and ``end`` (code point offsets), ``is_base`` and ``confidence``. Base spans are
    the leftmost non-overlapping regex matches of each seed kind that pass validation. The remaining spans are all
    mentions of discovered identifiers, or of those in ``seeds`` (instance, kind), that do not overlap a base span.
    Spans are sorted by kind, in ``SEED_KINDS`` order, then by start. Null or empty texts have no spans. Rows with null
    ids and duplicate rows each get their own result.
    """
    kind_order = F.array_position(
        F.array_append(F.lit(list(SEED_KINDS)), F.col("kind")), F.col("kind")
    )
    span = F.struct("kind", "start", "end", "is_base", "confidence").alias("span")
    spans_by_row = (
        _detect_spans(docs, seeds, bootstrap)
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct(kind_order, span)))["span"].alias(
                "spans"
            )
        )
    )
    keyed_docs = select_id_and_text(docs).select("doc_id", _row_key())
    docs_with_spans = salted_join(
        keyed_docs, spans_by_row, "row", how="left", largest_group=max_rows_per_id(docs)
    )
    return docs_with_spans.select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. All rows are kept, and only ``text`` is modified.
    """
    span_window = Window.partitionBy("row").orderBy("start", F.desc("end"), "kind")
    max_previous_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        _detect_spans(docs, seeds, bootstrap)
        .withColumn(
            "opens", F.coalesce(F.col("start") >= max_previous_end, F.lit(True))
        )
        .withColumn(
            "opener",
            F.last(F.when(F.col("opens"), F.struct("start", "kind")), True).over(
                span_window
            ),
        )
        .groupBy("row", "opener")
        .agg(F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("opener.start", "end", "opener.kind"))
            ).alias("spans")
        )
    )
    redacted_text = replace_spans(
        F.col("text"),
        F.col("spans"),
        lambda span: F.format_string("<%s>", F.upper(span.kind)),
    )
    packed_docs = pack_other_columns(docs, _row_key())
    docs_with_spans = salted_join(
        packed_docs,
        materialize(merged_spans),
        "row",
        how="left",
        largest_group=max_rows_per_id(docs),
    )
    return unpack_other_columns(
        docs_with_spans.withColumn("text", redacted_text), docs.columns
    )


def _row_key() -> Column:
    """Build a join key from the id and a text hash, so that it also works for null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    ).alias("row")


def _detect_spans(
    docs: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    mentions = materialize(_extract_mentions(select_id_and_text(docs)))
    base_mentions = mentions.where(F.col("kind") != _CANDIDATE)
    seed_entities = base_mentions.select("instance", "kind")
    if seeds is not None:
        seed_entities = seed_entities.union(
            seeds.select(F.lower("instance"), "kind").dropna()
        )
    seed_entities = seed_entities.groupBy("instance").agg(
        F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
    )
    entities = _propagate_confidence(
        materialize(seed_entities),
        _build_pattern_graph(docs, mentions, bootstrap),
        bootstrap,
    )
    discovered_mentions = lookup_join(
        mentions.where(F.col("kind") == _CANDIDATE).drop("kind"), entities, "instance"
    )
    columns = ["row", "kind", "start", "end"]
    return base_mentions.select(
        *columns, F.lit(True).alias("is_base"), F.lit(1.0).alias("confidence")
    ).union(discovered_mentions.select(*columns, F.lit(False), "confidence"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract valid base matches and the candidates that do not overlap them, with offsets and context patterns."""
    kinds = SEED_KINDS | {_CANDIDATE: _CANDIDATE_KIND}
    matches = (
        docs.where(F.col("text").rlike("[0-9@]"))
        .select(
            _row_key(),
            F.concat(
                *(_extract_matches(F.col("text"), *kind) for kind in kinds.items())
            ).alias("matches"),
        )
        .select("row", F.inline_outer("matches"))
        .where(F.col("kind").isNotNull())
    )
    kind_window = Window.partitionBy("row", "kind").orderBy("number")
    valid_matches = (
        matches.groupBy(matches.columns)
        .agg(F.count("*").alias("repeats"))
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .where("is_valid")
    )
    is_base = F.col("kind") != _CANDIDATE
    row_window = Window.partitionBy("row")
    previous_base_end = F.max(F.when(is_base, F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_base_start = F.min(F.when(is_base, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps_base = F.coalesce(
        (previous_base_end > F.col("start")) | (next_base_start < F.col("end")),
        F.lit(False),
    )
    return (
        valid_matches.withColumn("is_kept", is_base | ~overlaps_base)
        .where("is_kept")
        .select("row", "kind", "start", "end", "instance", "patterns", "repeats")
    )


def _extract_matches(text: Column, kind_name: str, kind: SeedKind) -> Column:
    """Return an array with one struct per regex match; ``gap`` is the number of characters since the previous match."""

    def build_match_structs(gaps: Column) -> Column:
        def build_match_struct(match: Column, index: Column) -> Column:
            words_before = _words(F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)))
            words_after = _words(F.left(gaps[index + 1], F.lit(_CONTEXT_CHARACTERS)))
            patterns = F.concat(
                _extract_context_patterns("before", words_before, -1, -2),
                _extract_context_patterns("after", words_after, 1, 1),
            )
            return F.struct(
                F.lit(kind_name).alias("kind"),
                index.alias("number"),
                F.length(gaps[index]).alias("gap"),
                F.length(match).alias("length"),
                kind.is_valid(match).alias("is_valid"),
                F.lower(match).alias("instance"),
                patterns.alias("patterns"),
            )

        return F.transform(
            F.regexp_extract_all(text, F.lit(kind.pattern), 0), build_match_struct
        )

    return F.when(
        text.rlike(kind.pattern),
        evaluate_once(F.split(text, kind.pattern), build_match_structs),
    ).otherwise(F.array())


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_SEPARATOR_PATTERN), "")


def _extract_context_patterns(
    side: str, context: Column, unigram_index: int, bigram_index: int
) -> Column:
    """Return the adjacent unigram and bigram on one side of a mention, each as a hashed ``phrase``."""

    def hash_phrases(words: Column) -> Column:
        unigram_hash = F.xxhash64(F.element_at(words, unigram_index))
        bigram_hash = F.xxhash64(
            F.element_at(words, bigram_index), F.element_at(words, bigram_index + 1)
        )
        return F.array(
            F.when(F.size(words) > 0, unigram_hash),
            F.when(F.size(words) > 1, bigram_hash),
        )

    phrase_hashes = F.array_compact(evaluate_once(context, hash_phrases))
    return F.transform(
        phrase_hashes,
        lambda phrase: F.struct(F.lit(side).alias("side"), phrase.alias("phrase")),
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Build the edges from each pattern (``side``, ``phrase``) to each ``instance`` it occurs next to.

    ``mentions`` is the co-occurrence count and ``divisor`` is the denominator of the pattern's confidence. Patterns
    that can never be trusted are pruned. Phrase frequencies are computed in a single pass over the corpus.
    """
    edges = materialize(
        mentions.select("instance", "repeats", F.inline("patterns"))
        .groupBy("side", "phrase", "instance")
        .agg(F.sum("repeats").alias("mentions"))
    )
    supported_patterns = materialize(
        edges.groupBy("side", "phrase")
        .agg(F.count("*").alias("instances"), F.sum("mentions").alias("all_mentions"))
        .where(F.col("instances") >= bootstrap.min_instances)
    )
    eligible_patterns = (
        supported_patterns.join(
            _count_phrases(docs, supported_patterns.select("phrase").distinct()),
            "phrase",
            "left",
        )
        .select(
            "side",
            "phrase",
            "all_mentions",
            (F.greatest("occurrences", "all_mentions") + 1).alias("divisor"),
        )
        .where(F.col("all_mentions") / F.col("divisor") >= bootstrap.min_confidence)
    )
    return lookup_join(edges, eligible_patterns, "side", "phrase").select(
        "side", "phrase", "instance", "mentions", "divisor"
    )


def _count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count corpus-wide ``occurrences`` of unigrams and bigrams, covering at least those in ``phrases``.

    If ``phrases`` is small enough to broadcast, all other phrases are filtered out first. Counts are aggregated
    map-side in either case.
    """
    bigrams = evaluate_once(
        _words(F.col("text")),
        lambda words: F.arrays_zip(words, F.slice(words, 2, F.size(words))),
    )
    corpus_phrases = docs.select(F.inline(bigrams).alias("word", "next")).selectExpr(
        "stack(2, xxhash64(word), if(next IS NULL, NULL, xxhash64(word, next))) AS phrase"
    )
    target_phrases = create_snapshot(phrases, count=F.count("*"))
    if target_phrases["count"] <= _MAX_BROADCAST_PHRASES:
        corpus_phrases = corpus_phrases.join(
            F.broadcast(target_phrases.rows), "phrase", "left_semi"
        )
    return corpus_phrases.groupBy("phrase").agg(F.count("*").alias("occurrences"))


def _propagate_confidence(
    seeds: DataFrame, graph: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the seeds and all discovered identifiers, each with its most likely ``kind`` and its ``confidence``."""
    graph_snapshot = create_snapshot(graph, edges=F.count("*"))
    entities = seeds
    for _ in range(bootstrap.iterations if graph_snapshot["edges"] else 0):
        trusted_patterns = (
            lookup_join(graph_snapshot.rows, entities, "instance")
            .groupBy("side", "phrase", "kind")
            .agg(
                F.count("*").alias("instances"),
                F.expr("sum(mentions * confidence) / max(divisor) AS confidence"),
            )
            .where(
                (F.col("instances") >= bootstrap.min_instances)
                & (F.col("confidence") >= bootstrap.min_confidence)
            )
        )
        scored_instances = (
            lookup_join(graph_snapshot.rows, trusted_patterns, "side", "phrase")
            .groupBy("instance", "kind")
            .agg(
                *(
                    F.expr(f"max(if(side = '{side}', confidence, 0)) AS {side}")
                    for side in ("before", "after")
                )
            )
            .select(
                "instance",
                "kind",
                (1 - (1 - F.col("before")) * (1 - F.col("after"))).alias("confidence"),
            )
        )
        best_kinds = (
            seeds.union(scored_instances)
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        )
        entities = materialize(
            best_kinds.select("instance", "best.kind", "best.confidence")
        )
    return entities
