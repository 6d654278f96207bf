"""Tests for conversation deduplication and formatting. All conversations in this file are synthetic."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from claimgraph.llm import queries
from claimgraph.llm.chat import format_conversations
from tests.llm.corpora import read_stored_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def brute_force_conversations(rows):
    turns_by_id = defaultdict(tuple)
    for conv_id, _, role, text in sorted(set(rows)):
        turns_by_id[conv_id] += ((role, text),)
    prefixes = {
        turns[:length] for turns in turns_by_id.values() for length in range(len(turns))
    }
    copy_counts = Counter(turns_by_id.values())
    first_ids = {turns: conv_id for conv_id, turns in reversed(turns_by_id.items())}
    return {
        conv_id: (
            len(turns),
            copy_counts[turns],
            "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns),
        )
        for turns, conv_id in first_ids.items()
        if turns not in prefixes
    }


def reassemble_parts(parts):
    conversations = {}
    for row in sorted(parts.collect()):
        conversations[row.conv_id] = (
            row.n_turns,
            row.n_copies,
            conversations.get(row.conv_id, [""])[-1] + row.text,
        )
    return conversations


def test_keeps_only_maximal_conversations(spark, any_size):
    rng = random.Random(0)
    rows = [
        (
            conv_id,
            turn * (1 + conv_id % 3),
            rng.choice(["user", "assistant"]),
            rng.choice("ab"),
        )
        for conv_id in range(150)
        for turn in range(rng.randint(1, 4) if conv_id else 200)
    ]
    turns = spark.createDataFrame(rows + rows[::7], TURNS_SCHEMA).withColumns(
        {"position": F.lit(1), "digest": F.lit(1)}
    )
    assert reassemble_parts(
        format_conversations(turns, turns_per_part=3)
    ) == brute_force_conversations(rows)


def test_sample_logs(spark, sample_dir):
    rows = read_stored_rows(
        sample_dir, "conversations", ("conv_id", "turn", "role", "text")
    )
    assert reassemble_parts(
        queries.maximal_conversations(spark, sample_dir)
    ) == brute_force_conversations(rows)


def test_nulls_ties_and_loss_spans(spark):
    long_text = "🙂" * 100_000
    rows = [
        (1, 0, "user", "é"),
        (1, 1, "assistant", long_text),
        (1, None, None, None),
        (1, 2, "assistant", None),
    ]
    rows += [(None, 0, "user", "x"), (None, 0, "user", "y"), (2, 5, "unknown", "")]
    actual = {
        row.conv_id: row
        for row in format_conversations(
            spark.createDataFrame(rows, TURNS_SCHEMA)
        ).collect()
    }
    assert {conv_id: row.n_turns for conv_id, row in actual.items()} == {1: 4, None: 2}
    assert actual[1].text.startswith(
        "<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\né"
    )
    assert [actual[1].text[start:end] for start, end in actual[1].loss_spans] == [
        f"{long_text}<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], TURNS_SCHEMA)).collect() == []
