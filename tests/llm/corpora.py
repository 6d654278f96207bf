"""Small synthetic corpora for testing the corpus operators."""

import random
import re
import string

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "one",
    "Ünïcödé ÀB 漢字 🙂🙂 \ufeff\u00a0\u2003 x\x1cy\x85z\x00",
    "it's  they'll   'x' <|endoftext|>\r\n\r\n  end  ",
    "a" * 50_001,
    "ab cd " * 20_000,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "score",
    "block",
    "held_out",
    "others",
    "row",
    "spans",
    "ids",
    "rank",
    "node",
    "kind",
    "target",
    "n_hit",
    "part",
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_text(seed, length, vocabulary=400):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(length))


def _make_word(number):
    return "".join(string.ascii_lowercase[int(digit)] for digit in f"{number:03d}")


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    return spark.createDataFrame(list(rows), DOCUMENTS_SCHEMA).selectExpr(
        "*", *(f"7 AS {name}" for name in CLASHING_COLUMNS)
    )


def make_edge_case_rows():
    """Return a row per edge-case text, followed by a row with a null id and a duplicate row."""
    return [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]


def read_stored_rows(data_dir, table="documents", columns=("doc_id", "text")):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]
