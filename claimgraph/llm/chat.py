"""Convert chat logs to training text using only DataFrame operations.

A service that logs the full history with every request stores the same conversation many times, one turn longer each
time. These prefix snapshots are detected with rolling hashes of their turns, and only maximal conversations are rendered.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.operators.joins import lookup_join
from claimgraph.operators.running import with_preceding_sums
from claimgraph.scratch import materialize

_TURN_KEY = ["conversation", "turn", "digest"]
_HASH_COLUMNS = ("hash_a", "hash_b")


@dataclass(frozen=True)
class ChatTemplate:
    """Template for rendering a turn as ``opening``, role, ``separator``, text, ``closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    unknown_role: str = "unknown"
    trained_roles: Sequence[str] = ("assistant",)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1000,
) -> DataFrame:
    """Render the conversations in ``turns`` (conv_id, turn, role, text) that are not a prefix of a longer one.

    Conversations are compared by role and text in ``turn`` order, ignoring the turn numbers themselves. Duplicates
    are collapsed to the smallest id and counted in ``n_copies``. The other output columns are ``conv_id``, ``n_turns``,
    ``part``, ``text`` and ``loss_spans``, the code point ranges of the trained roles' text and closing markers. Output
    is split into parts of ``turns_per_part`` turns, numbered from 0, so no task has to hold an unbounded conversation.

    Duplicate rows count once. Distinct rows with the same turn number are all kept, ordered by digest, and null turn
    numbers sort first. Null text is treated as empty, a null role as ``unknown_role``, and null ids as one conversation.
    """
    normalised_turns = turns.select(
        F.coalesce(F.col("conv_id").cast("bigint").cast("string"), F.lit("")).alias(
            "conversation"
        ),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-(2**63))).alias("turn"),
        F.coalesce("role", F.lit(template.unknown_role)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    ).withColumn(
        "digest",
        F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)),
    )
    prefixes = materialize(
        _add_rolling_hashes(materialize(normalised_turns.select(_TURN_KEY).distinct()))
    )
    retained_turns = lookup_join(
        prefixes.select(*_TURN_KEY, "position"),
        _filter_maximal_conversations(prefixes),
        "conversation",
    )
    parts = (
        normalised_turns.join(retained_turns, _TURN_KEY)
        .groupBy(
            "conv_id",
            "n_turns",
            "n_copies",
            F.expr(f"int(position DIV {turns_per_part:d}) AS part"),
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "role", "text"))).alias(
                "turns"
            )
        )
    )
    return parts.select(
        "conv_id",
        "part",
        "n_turns",
        "n_copies",
        *_render_turns(F.col("turns"), template),
    )


def _add_rolling_hashes(turns: DataFrame) -> DataFrame:
    """Add each turn's ``position``, the rolling hashes of the preceding turns, and the turn's own hash increments.

    A prefix's 128-bit hash is the sum of its turn hashes, each salted with its position. Because the hash is
    additive, it can be carried across slices of a very large conversation.
    """
    numbered_turns = materialize(
        with_preceding_sums(
            turns, ["conversation"], ["turn", "digest"], position=F.lit(1)
        )
    )
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "position", "digest").cast("decimal(20, 0)")
        for name in _HASH_COLUMNS
    }
    prefixes = with_preceding_sums(
        numbered_turns, ["conversation"], ["position"], **turn_hashes
    )
    return prefixes.withColumns(
        {f"{name}_step": turn_hash for name, turn_hash in turn_hashes.items()}
    )


def _filter_maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those whose full hash matches a proper prefix of another conversation."""
    full_hashes = prefixes.groupBy("conversation").agg(
        F.count("*").alias("n_turns"),
        *(F.sum(f"{name}_step").alias(name) for name in _HASH_COLUMNS),
    )
    deduplicated = full_hashes.groupBy("n_turns", *_HASH_COLUMNS).agg(
        F.min(F.col("conversation").try_cast("bigint")).alias("conv_id"),
        F.count("*").alias("n_copies"),
    )
    proper_prefixes = (
        prefixes.where("position > 0")
        .select(F.col("position").alias("n_turns"), *_HASH_COLUMNS)
        .distinct()
    )
    maximal = deduplicated.join(
        proper_prefixes, ["n_turns", *_HASH_COLUMNS], "left_anti"
    )
    return maximal.drop(*_HASH_COLUMNS).withColumn(
        "conversation", F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    )


def _render_turns(turns: Column, template: ChatTemplate) -> tuple[Column, Column]:
    def render_turn(turn: Column) -> Column:
        pieces = (
            F.lit(template.opening),
            turn.role,
            F.lit(template.separator),
            turn.text,
            F.lit(template.closing),
        )
        return F.concat(*pieces)

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.length
            + len(template.opening)
            + F.length(turn.role)
            + len(template.separator)
        )
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(
            turn.role.isin(*template.trained_roles), extended_spans
        ).otherwise(acc.spans)
        return F.struct(end.alias("length"), spans.alias("spans"))

    initial_acc = F.expr(
        "struct(0L AS length, CAST(array() AS array<struct<start: bigint, end: bigint>>) AS spans)"
    )
    text = F.array_join(F.transform(turns, render_turn), "")
    return text.alias("text"), F.aggregate(
        turns, initial_acc, accumulate_spans
    ).spans.alias("loss_spans")
