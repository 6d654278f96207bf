"""Cross-screen summaries: flagged providers, and each screen's precision and recall on past reviews."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.graph.rings import monthly_cycles
from claimgraph.models.risk import build_fraud_labels
from claimgraph.schema import BILLING
from claimgraph.screens import collusion, duplicates, peers, timing
from claimgraph.session import run_concurrently

# Screen name -> (screen function, SQL expression for the NPI or NPIs flagged by a finding).
SCREENS = {
    "price_outliers": (peers.price_outliers, "npi"),
    "intensity_outliers": (peers.intensity_outliers, "npi"),
    "spikes": (timing.spikes, "npi"),
    "repeated_amounts": (duplicates.repeated_amounts, BILLING),
    "double_billing": (duplicates.double_billing, "top_biller"),
    "shared_rosters": (collusion.shared_rosters, "explode(array(npi_a, npi_b))"),
    "monthly_rings": (monthly_cycles, "explode(members)"),
}


def collect_red_flags(claims: DataFrame) -> DataFrame:
    """Return each flagged provider with its finding count per screen and the number of ``screens`` that flag it."""
    results = run_concurrently(
        claims.sparkSession,
        *(partial(screen, claims) for screen, _ in SCREENS.values()),
    )
    findings = [
        result.selectExpr(f"{npi_expr} AS npi", f"'{name}' AS screen")
        for result, (name, (_, npi_expr)) in zip(results, SCREENS.items())
    ]
    finding_counts = {name: F.count_if(F.col("screen") == name) for name in SCREENS}
    screen_count = sum((count > 0).cast("int") for count in finding_counts.values())
    by_provider = reduce(DataFrame.union, findings).groupBy("npi")
    return by_provider.agg(
        screen_count.alias("screens"),
        *(count.alias(name) for name, count in finding_counts.items()),
    )


def compute_hit_rates(flags: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each screen's flagged provider count, and its precision and recall on providers with a fraud label."""
    labels = build_fraud_labels(outcomes)
    total_fraud_count = labels.agg(F.sum("fraud_label")).scalar()
    return (
        flags.join(labels, "npi", "left")
        .unpivot("fraud_label", list(SCREENS), "screen", "findings")
        .where("findings > 0")
        .groupBy("screen")
        .agg(
            F.count("*").alias("flagged"),
            F.count("fraud_label").alias("decided"),
            F.expr("count_if(fraud_label = 1) AS confirmed"),
        )
        .withColumns(
            {
                "precision": F.try_divide("confirmed", "decided"),
                "recall": F.try_divide("confirmed", total_fraud_count),
            }
        )
    )
