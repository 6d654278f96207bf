"""Full-text search over provider fact sheets, for investigators' free-text questions.

A fact sheet lists every procedure that a provider bills and every screen that flags it. The retrieval model is sparse
and built from procedure descriptions: terms are weighted by inverse document frequency (IDF) and by field (Robertson
et al., 2004). All providers of a procedure share its vector, so a question is scored once per procedure, and its terms
only count together if they match the same procedure. The glossary maps investigators' terms to screens.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.model import provider_nodes
from claimgraph.operators.joins import FanOutTable, LookupTable, with_group_aggregates
from claimgraph.operators.ranking import top_k_per_group
from claimgraph.schema import BILLING, CODE
from claimgraph.scratch import materialize, create_snapshot
from claimgraph.screens import duplicates, peers, timing
from claimgraph.session import run_concurrently
from claimgraph.spending.totals import aggregate_by_biller_and_procedure

# Screen name used in glossaries -> (screen function, NPI expression, procedure code expression, fact sheet text).
_SCREENS = {
    "peer_price_outliers": (
        peers.price_outliers,
        "npi",
        CODE,
        "paid far more per claim than its peers",
    ),
    "service_intensity_outliers": (
        peers.intensity_outliers,
        "npi",
        CODE,
        "far more claims per person than its peers",
    ),
    "billing_spikes": (
        timing.spikes,
        "npi",
        "string(NULL)",
        "a month far above its own recent level",
    ),
    "repeated_amount_runs": (
        duplicates.repeated_amounts,
        BILLING,
        CODE,
        "the same amount month after month",
    ),
}

# The first sentence of a description is the procedure name; the rest are notes.
_FIELD_WEIGHTS = {CODE: 1.0, "name": 1.0, "specialty": 0.3, "notes": 0.05}
_SAME_PROCEDURE_BONUS = 0.01

# Words that are common in questions but carry no information about the topic.
_STOP_WORDS = (
    "a an and any are as at but by did do does each for from had has have i if in into is it its of on only or "
    "provider providers show than that the their those to was were what which who whose with"
).split()


class FactSheetIndex:
    """A reusable search index over the fact sheets of all providers in ``claims``.

    ``catalog`` describes procedure codes and ``glossary`` maps terms to screens. A code without a description is
    still searchable by the code itself.
    """

    def __init__(self, claims: DataFrame, catalog: DataFrame, glossary: DataFrame):
        self._providers = materialize(provider_nodes(claims))
        self._billed = FanOutTable(
            aggregate_by_biller_and_procedure(claims).selectExpr(
                "npi", CODE, "double(paid) AS paid"
            ),
            CODE,
        )
        self._findings = FanOutTable(_findings(claims), "screen")
        self._glossary = _extract_terms(
            glossary.where(F.col("screen").isin(*_SCREENS)), "term", "screen"
        )

        sentences = F.split(
            F.trim(F.regexp_replace("description", r"\s+", " ")), r"\. ", 2
        )
        parsed_catalog = catalog.withColumns(
            {"name": F.get(sentences, 0), "notes": F.get(sentences, 1)}
        )
        codes = self._billed.rows.select(CODE).distinct()
        procedures = create_snapshot(
            codes.join(parsed_catalog.select(*_FIELD_WEIGHTS), CODE, "left"),
            count=F.count("*"),
        )
        self._names = LookupTable(procedures.rows.select(CODE, "name"))
        stack_args = ", ".join(
            f"{field}, {weight}D" for field, weight in _FIELD_WEIGHTS.items()
        )
        field_texts = procedures.rows.selectExpr(
            CODE, f"stack({len(_FIELD_WEIGHTS)}, {stack_args}) AS (text, weight)"
        )
        term_weights = (
            _extract_terms(field_texts, "text", CODE, "weight")
            .groupBy("term", CODE)
            .agg(F.max("weight").alias("weight"))
        )
        self._vectors = FanOutTable(term_weights, "term")
        weighted_idf = F.log(1 + procedures["count"] / F.count("*")) * F.max("weight")
        self._rarity = self._vectors.rows.groupBy("term").agg(
            weighted_idf.alias("rarity")
        )

    def sheets(self, providers: DataFrame | None = None) -> DataFrame:
        """Return the ``sheet`` text for each ``npi`` in ``providers``, or for all providers by default."""
        providers = (
            self._providers if providers is None else providers.select("npi").distinct()
        )
        billed_procedures = self._names.join(
            self._billed.rows.join(providers, "npi", "left_semi"), CODE
        )
        screen_descriptions = F.create_map(
            *(
                F.lit(text)
                for name, screen in _SCREENS.items()
                for text in (name, screen[-1])
            )
        )
        procedure_sections = billed_procedures.groupBy("npi").agg(
            _format_list_section(
                "Bills", F.concat_ws(" ", CODE, F.nullif("name", F.lit("")))
            )
        )
        finding_sections = self._findings.rows.groupBy("npi").agg(
            _format_list_section("Findings", screen_descriptions[F.col("screen")])
        )
        sections = providers.join(procedure_sections, "npi", "left").join(
            finding_sections, "npi", "left"
        )
        sheet = F.concat_ws(
            " ", F.format_string("Provider %s.", "npi"), "Findings", "Bills"
        )
        return sections.select("npi", sheet.alias("sheet"))

    def search(self, questions: DataFrame, k: int = 10) -> DataFrame:
        """Return the top ``k`` fact sheets for each ``question_id``, ranked by relevance to its ``question_text``.

        A provider scores up to 1 for its best-matching procedure, up to 1 for the fraction of the question's glossary
        terms that match its findings, and 1 if the question contains its NPI. Ties are broken by the higher amount
        paid for that procedure, then by the higher finding count. A question with no matches returns no rows.
        """
        query_terms = materialize(
            _extract_terms(questions, "question_text", "question_id")
        )
        screen_terms = query_terms.join(self._glossary, "term")
        requested_screens = with_group_aggregates(
            screen_terms, ["question_id"], F.count_distinct("term").alias("asked")
        )
        matched_findings = materialize(self._findings.expand(requested_screens))
        screen_scores = matched_findings.groupBy("question_id", "npi").agg(
            (F.count_distinct("term") / F.max("asked")).alias("score"),
            F.sum("findings").alias("findings"),
        )
        npi_matches = (
            _extract_terms(self._providers, "npi", "npi")
            .join(query_terms, "term")
            .select("question_id", "npi")
            .distinct()
        )
        total_scores = (
            self._procedure_scores(query_terms, matched_findings)
            .unionByName(screen_scores, allowMissingColumns=True)
            .unionByName(
                npi_matches.withColumn("score", F.lit(1.0)), allowMissingColumns=True
            )
            .groupBy("question_id", "npi")
            .agg(
                *(
                    F.round(F.sum(name), 9).alias(name)
                    for name in ("score", "paid", "findings")
                )
            )
        )
        sort_order = [F.desc("score"), F.desc("paid"), F.desc("findings"), "npi"]
        top_results = materialize(
            top_k_per_group(total_scores, ["question_id"], sort_order, k)
        )
        return top_results.join(self.sheets(top_results), "npi").select(
            "question_id", "rank", "npi", "score", "sheet"
        )

    def _procedure_scores(
        self, query_terms: DataFrame, matched_findings: DataFrame
    ) -> DataFrame:
        weighted_terms = with_group_aggregates(
            query_terms.join(self._rarity, "term"),
            ["question_id"],
            F.sum("rarity").alias("total"),
        )
        coverage = (
            self._vectors.expand(weighted_terms)
            .groupBy("question_id", CODE)
            .agg(F.expr("round(sum(weight * rarity / total), 9) AS coverage"))
        )
        bonuses = matched_findings.select(
            "question_id", "npi", CODE, F.lit(_SAME_PROCEDURE_BONUS).alias("bonus")
        ).distinct()
        return (
            self._billed.expand(coverage)
            .join(bonuses, ["question_id", "npi", CODE], "left")
            .groupBy("question_id", "npi")
            .agg(
                F.expr(
                    "max(struct(coverage + coalesce(bonus, 0) AS score, paid)) AS best"
                )
            )
            .select("question_id", "npi", "best.*")
        )


def _findings(claims: DataFrame) -> DataFrame:
    def run_screen(name: str) -> DataFrame:
        screen, npi_expr, code_expr, _ = _SCREENS[name]
        return screen(claims).selectExpr(
            f"'{name}' AS screen", f"{npi_expr} AS npi", f"{code_expr} AS {CODE}"
        )

    results = run_concurrently(
        claims.sparkSession, *(partial(run_screen, name) for name in _SCREENS)
    )
    return (
        reduce(DataFrame.union, results)
        .groupBy("screen", "npi", CODE)
        .agg(F.count("*").alias("findings"))
    )


def _format_list_section(heading: str, item: Column) -> Column:
    return F.format_string(
        f"{heading}: %s.", F.array_join(F.sort_array(F.collect_set(item)), "; ")
    ).alias(heading)


def _extract_terms(df: DataFrame, text_col: str, *key_cols: str) -> DataFrame:
    """Tokenize into distinct lowercase terms, removing stop words and stemming so that "spikes" matches "spike"."""
    tokens = F.explode(
        F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{N}]+"), 0)
    ).alias("word")
    stem = F.regexp_replace(
        "word", r"(?<=[a-z]{3})(?:edly|ing|ed|es|ly|e|s)$", ""
    ).alias("term")
    return (
        df.select(*key_cols, tokens)
        .where(~F.col("word").isin(_STOP_WORDS))
        .select(*key_cols, stem)
        .distinct()
    )
