"""Expected payments per biller, procedure and month, estimated from earlier years.

The log price per claim is modelled as a time trend plus procedure, biller and interaction effects. Effects are fitted
sequentially, each as a grouped mean of the residuals from the others, and are shrunk towards 0 when there are few
observations. Unseen billers and procedures get an effect of 0.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimgraph.functions.keys import all_non_empty
from claimgraph.functions.money import is_priced, sum_amounts
from claimgraph.functions.months import is_valid_month, to_month_index
from claimgraph.schema import BILLING, CLAIMS, CODE, MONTH
from claimgraph.scratch import materialize, create_snapshot

# Shrinkage priors: the pseudo-count of zero-effect observations for each type of effect.
_PROCEDURE_PRIOR = 0.05
_BILLER_PRIOR = 0.5
_PAIR_PRIOR = 0.5


def predict_expected_payments(claims_df: DataFrame) -> DataFrame:
    """Return ``expected_paid`` and actual ``paid`` for each biller, procedure and month in the latest year."""
    monthly_totals = create_snapshot(
        claims_df.where(all_non_empty(BILLING, CODE) & is_valid_month() & is_priced())
        .groupBy(F.col(BILLING).alias("npi"), CODE, F.col(MONTH).alias("month"))
        .agg(F.sum(CLAIMS).alias("claims"), sum_amounts().alias("paid"))
        .withColumn("month_no", to_month_index("month")),
        latest=F.max("month_no"),
    )
    monthly_df = monthly_totals.rows.withColumn(
        "time", F.col("month_no") - (monthly_totals["latest"] or 0) // 12 * 12
    )
    pair_stats = create_snapshot(
        monthly_df.where("time < 0")
        .withColumn("log_price", F.expr("ln(double(paid) / claims)"))
        .groupBy("npi", CODE)
        .agg(
            F.expr("count(*) AS months"),
            F.expr("avg(log_price) AS log_price"),
            F.expr("avg(time) AS time"),
            F.expr("covar_pop(time, log_price) * count(*) AS covariation"),
            F.expr("var_pop(time) * count(*) AS variation"),
        ),
        trend=F.expr("sum(covariation) / (sum(variation) + 1000)"),
        log_price=F.avg("log_price"),
        time=F.avg("time"),
    )
    latest_year_df = monthly_df.where("time >= 0")
    output_cols = ["npi", CODE, "month", "claims", "paid"]
    if pair_stats["trend"] is None:
        return latest_year_df.select(
            *output_cols, F.lit(None).cast("double").alias("expected_paid")
        )

    baseline = pair_stats["log_price"] + pair_stats["trend"] * (
        F.col("time") - pair_stats["time"]
    )
    effect_dfs = _fit_effects(
        pair_stats.rows.select(
            "npi", CODE, "months", (F.col("log_price") - baseline).alias("deviation")
        )
    )
    log_price = baseline
    for effect_df in effect_dfs:
        *join_keys, effect_col = effect_df.columns
        latest_year_df = latest_year_df.join(effect_df, join_keys, "left")
        log_price += F.coalesce(effect_col, F.lit(0.0))
    # Clamp the log price so predictions stay positive and finite when extrapolating far beyond the training period.
    clamped_log_price = F.greatest(F.least(log_price, F.lit(50.0)), F.lit(-50.0))
    return latest_year_df.select(
        *output_cols,
        (F.exp(clamped_log_price) * F.col("claims")).alias("expected_paid"),
    )


def _fit_effects(pairs_df: DataFrame) -> list[DataFrame]:
    """Fit procedure, biller and interaction effects. Each result has its join keys first and the effect column last."""

    def fit_effect(
        df: DataFrame, group_key: str, residual_expr: str, prior: float, output_col: str
    ) -> DataFrame:
        return materialize(
            df.groupBy(group_key).agg(
                F.expr(f"sum({residual_expr}) / (count(*) + {prior}D) AS {output_col}")
            )
        )

    procedures_df = fit_effect(
        pairs_df, CODE, "deviation", _PROCEDURE_PRIOR, "of_procedure"
    )
    billers_df = fit_effect(
        pairs_df.join(procedures_df, CODE),
        "npi",
        "deviation - of_procedure",
        _BILLER_PRIOR,
        "of_biller",
    )
    procedures_df = fit_effect(
        pairs_df.join(billers_df, "npi"),
        CODE,
        "deviation - of_biller",
        _PROCEDURE_PRIOR,
        "of_procedure",
    )
    interaction_expr = f"(deviation - of_procedure - of_biller) * months / (months + {_PAIR_PRIOR}D) AS of_pair"
    return [
        procedures_df,
        billers_df,
        pairs_df.join(procedures_df, CODE)
        .join(billers_df, "npi")
        .selectExpr("npi", CODE, interaction_expr),
    ]
