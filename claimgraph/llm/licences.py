"""Detect licence notices by sentence matching, following German, Manabe and Inoue (2010).

Each text is split into sentences, which are normalised and matched against the known licence sentences. The resulting
sequence of sentence IDs is matched against ordered rules. Everything runs as column expressions, without a shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.llm.corpus import evaluate_once, select_id_and_text
from claimgraph.llm.licence_rules import (
    CATEGORIES,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

UNKNOWN_SENTENCE = "Unknown"

_PROSE_MARKER = "-"
# Terminal punctuation followed by whitespace, or a line without words. A single newline is treated as line wrapping.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?<!\b[vV]er\.)(?=\s)|\n[^\p{L}\p{N}\n]*+\n"
_NORMALISATIONS = (
    (r"(?<![0-9])\.|\.(?![0-9])", " "),
    (r"[^\p{L}\p{N}.+]+", " "),
    (r"licenc", "licens"),
    (r"(?:\b(?:ver|v) ?|(?<=gpl)v)(?=[0-9])", " version "),
    (r"  +", " "),
)


def scan_licences(
    docs: DataFrame,
    *,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, ``sentence_ids``, ``licences``, ``category`` and ``n_unknown`` for each row.

    ``sentence_ids`` lists, in order, the IDs of all sentences in the text that contain a keyword; ``n_unknown`` counts
    those that match no pattern. A rule's sentences must be consecutive, with no other prose between them. Rules are
    applied in order and each consumes the sentences it matches, so a longer notice is not also reported as a shorter
    one that it contains. ``licences`` holds the sorted, distinct matches, and ``category`` is their most restrictive
    category. Without a match, ``category`` is "unknown" if any sentence contains a keyword and "none" otherwise,
    including for null and empty texts. Rows with null ids and duplicate rows each get their own result.
    """

    def classify_sentence(sentence: Column) -> Column:
        matched_ids = evaluate_once(
            _normalise_sentence(sentence),
            lambda normalised: _identify_sentences(normalised, sentences),
        )
        prose_marker = F.when(
            sentence.rlike(r"\p{L}{3}"), F.lit([_PROSE_MARKER])
        ).otherwise(F.array())
        return F.when(_has_keyword(sentence, keywords), matched_ids).otherwise(
            prose_marker
        )

    id_sequence = F.flatten(
        F.transform(F.split("text", _SENTENCE_END), classify_sentence)
    )
    id_sequence = F.when(_has_keyword(F.col("text"), keywords), id_sequence).otherwise(
        F.array()
    )
    scan_results = F.transform(
        F.array(id_sequence),
        lambda ids: F.struct(
            F.array_remove(ids, _PROSE_MARKER).alias("sentence_ids"),
            _match_licences(ids, rules).alias("licences"),
        ),
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", F.inline_outer(scan_results))
        .withColumn(
            "category",
            _most_restrictive_category(F.col("licences"), F.col("sentence_ids"), rules),
        )
        .withColumn(
            "n_unknown",
            F.size(
                F.filter("sentence_ids", lambda name: name == UNKNOWN_SENTENCE)
            ).cast("bigint"),
        )
    )


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check for any keyword, ignoring case. The lookahead rejects most positions in one test, not one per keyword."""
    first_chars = "".join(sorted({re.escape(keyword[0]) for keyword in keywords}))
    return text.rlike(
        f"(?i)(?=[{first_chars}])(?:{'|'.join(map(re.escape, keywords))})"
    )


def _normalise_sentence(sentence: Column) -> Column:
    """Normalise to single-spaced lowercase words and version numbers, with one spelling of "license" and "version"."""
    sentence = F.lower(sentence)
    for pattern, replacement in _NORMALISATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _identify_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs of the matching patterns by position. Several can match, e.g. if a heading has no full stop."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})(?![^ ])")).alias("at"),
            F.lit(name).alias("name"),
        )
        for name, pattern in patterns.items()
    ]
    matched_ids = F.sort_array(F.filter(F.array(*matches), lambda match: match.at > 0))[
        "name"
    ]
    return evaluate_once(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN_SENTENCE])),
    )


def _match_licences(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(
            acc.unused, rule.pattern, f" {_PROSE_MARKER}"
        ).alias("unused")
        updated = F.struct(
            remaining, F.array_append(acc.found, rule.licence).alias("found")
        )
        return F.when(F.regexp_like(acc.unused, rule.pattern), updated).otherwise(acc)

    empty_array = F.array().cast("array<string>")
    rule_array = F.array(
        *(
            F.struct(
                F.lit(rule.licence).alias("licence"),
                F.lit(_rule_to_regex(rule)).alias("pattern"),
            )
            for rule in rules
        )
    )
    initial = F.struct(
        F.concat(F.lit(" "), F.array_join(sentence_ids, " ")).alias("unused"),
        empty_array.alias("found"),
    )
    licences = F.aggregate(
        rule_array,
        initial,
        apply_rule,
        lambda acc: F.sort_array(F.array_distinct(acc.found)),
    )
    return F.when(F.size(sentence_ids) > 0, licences).otherwise(empty_array)


def _rule_to_regex(rule: LicenceRule) -> str:
    """Convert a rule to a regex over a string of sentence IDs, each preceded by a space."""
    terms = (
        (term.rstrip("?"), "?" * term.endswith("?")) for term in rule.sentences.split()
    )
    return "".join(
        rf"(?: (?:{alternatives})\b){quantifier}" for alternatives, quantifier in terms
    )


def _most_restrictive_category(
    licences: Column, sentence_ids: Column, rules: Sequence[LicenceRule]
) -> Column:
    licences_by_category = {
        name: [rule.licence for rule in rules if rule.category == name]
        for name in CATEGORIES
    }
    category_matches = [
        F.when(F.arrays_overlap(licences, F.lit(ids)), name)
        for name, ids in licences_by_category.items()
        if ids
    ]
    return F.coalesce(
        *category_matches, F.when(F.size(sentence_ids) > 0, "unknown"), F.lit("none")
    )
