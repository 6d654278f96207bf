"""Tests for PII detection and redaction. All addresses and numbers in this file are synthetic."""

import random
import re

from claimgraph.llm import queries
from claimgraph.llm.personal_data import (
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
)
from tests.support import sha256


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: all(int(octet) <= 255 for octet in match.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        *"a.@-+_ ()1🙂é",
        "255",
        "0000000000001",
        "4111 1111 1111 1111",
        "x@y.z",
        "10.0.0.",
        "+44 20 7946 0000",
    ]
    rows = make_edge_case_rows() + [
        (20 + n, "".join(rng.choices(fragments, k=40))) for n in range(300)
    ]
    rows += [
        (None, "a@b.c_d@e.f"),
        (400, "1.2.3.4"),
        (400, "1.2.3.4"),
        (400, "x 1.2.3.256.1.1.1"),
    ]
    results = find_personal_data(
        documents(spark, rows), bootstrap=BootstrapConfig(iterations=0)
    ).collect()
    actual = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.is_base])
        for row in results
    ]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, find_reference_spans(text)) for doc_id, text in rows), key=repr
    )


def test_sample_corpus(spark, sample_dir):
    results = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc_id, text in read_stored_rows(sample_dir):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert results[doc_id][1:6] == (*counts, sha256(serialized_spans.encode()))
        assert set(results[doc_id].spans.split(",")) >= set(serialized_spans.split(","))


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark, any_size):
    local_numbers = [f"(020) 7946-01{n:02d}" for n in range(12)]
    texts = [f"call me at +44 20 7946 00{n:02d}" for n in range(60)] + [
        f"Call me at: {number}" for number in local_numbers
    ]
    texts += [f"hotline {number}" for number in [*local_numbers, "555-0199"]] + [
        "saw 555-0199"
    ]
    texts += (
        [f"the user{n}@example.com" for n in range(5)]
        + ["the 123456 stars"]
        + ["the the the"] * 9
    )
    texts += [f"badge B-100{n}" for n in range(5)]
    texts = [
        f"{make_text(n, 5)} {text} {make_text(-n - 1000, 5)}"
        for n, text in enumerate(texts)
    ]
    seeds_df = spark.createDataFrame(
        [(f"B-100{n}", "badge") for n in range(4)], "instance string, kind string"
    )
    results = find_personal_data(
        documents(spark, enumerate(texts)), seeds_df, BootstrapConfig(iterations=2)
    ).collect()
    discovered = [
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in results
        for span in row.spans
        if not span.is_base
    ]
    expected = [("phone", number) for number in [*local_numbers, "555-0199"] * 2] + [
        ("badge", f"B-100{n}") for n in range(5)
    ]
    assert sorted(discovered) == sorted(expected)


def test_redaction_handles_overlapping_spans_long_texts_and_nulls(spark):
    cases = {
        "🙂 a@b.example,\ufeff 10.0.0.1 é": "🙂 <EMAIL>,\ufeff <IP> é",
        "root@10.0.0.1 and +4222222222222.": "<EMAIL> and <PHONE>.",
        "10.0.0.1, " * 5000: "<IP>, " * 5000,
        None: None,
    } | {
        text: text
        for text in ("", "clean 42", "7" * 200_000, "a." * 50_000 + "@", "1 " * 50_000)
    }
    docs_df = documents(spark, enumerate(cases))
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == list(
        cases.values()
    )


def test_empty_table(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
