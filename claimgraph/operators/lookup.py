"""Key-based row lookups that use predicate pushdown in place of database indexes."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from claimgraph.schema import CLAIM_COLUMNS, KEY_COLUMN_BY_KIND, MONTH

MAX_PUSHED_KEYS = 1000
_NUM_HASH_BUCKETS = 65_536


class Requests:
    """Lookup requests, with a bounded-size summary used to prefilter scans.

    Up to ``MAX_PUSHED_KEYS`` distinct keys are pushed down to the scan, which enables data skipping on a clustered
    table. Larger key sets are summarized by their min/max range and hash buckets. The month range of each key kind
    is pushed down in both cases. The summary is only an optimization and never affects results.
    """

    def __init__(self, requests: DataFrame, within_months: bool = True):
        null_bounds = (
            {}
            if within_months
            else dict.fromkeys(["from_month", "to_month"], F.lit(None).cast("string"))
        )
        valid_df = requests.where(
            F.col("key_kind").isin(*KEY_COLUMN_BY_KIND) & F.isnotnull("key_value")
        ).withColumns(null_bounds)
        self._requests = valid_df.select(
            "request_id", "key_kind", "key_value", "from_month", "to_month"
        )
        month_bounds = [
            F.when(F.count(bound) == F.count("*"), agg_func(bound)).alias(bound)
            for bound, agg_func in (("from_month", F.min), ("to_month", F.max))
        ]
        self._summary = (
            valid_df.groupBy("key_kind", "key_value")
            .agg(*month_bounds)
            .take(MAX_PUSHED_KEYS + 1)
        )
        if len(self._summary) > MAX_PUSHED_KEYS:
            key_bounds = F.min("key_value").alias("lowest"), F.max("key_value").alias(
                "highest"
            )
            hash_buckets = F.collect_set(F.expr(_hash_bucket_sql("key_value"))).alias(
                "slots"
            )
            self._summary = (
                valid_df.groupBy("key_kind")
                .agg(*month_bounds, *key_bounds, hash_buckets)
                .collect()
            )

    def matches(
        self, df: DataFrame, columns: Mapping[str, str], month: str
    ) -> DataFrame:
        """Return each row once per matching request. ``columns`` maps each key kind to its column name."""
        prefilters = {
            kind: self._prefilter(kind, column, month)
            for kind, column in columns.items()
        }
        key_structs = [
            F.struct(
                F.lit(kind).alias("key_kind"),
                F.when(prefilters[kind], F.col(column)).alias("key_value"),
            )
            for kind, column in columns.items()
        ]
        after_start = F.col("from_month").isNull() | (
            F.col(month) >= F.col("from_month")
        )
        before_end = F.col("to_month").isNull() | (F.col(month) <= F.col("to_month"))
        keyed_df = df.where(reduce(operator.or_, prefilters.values())).select(
            F.inline(F.array(*key_structs)), "*"
        )
        return keyed_df.join(self._requests, ["key_kind", "key_value"]).where(
            after_start & before_end
        )

    def _prefilter(self, kind: str, column: str, month: str) -> Column:
        entries: list[Row] = [
            entry for entry in self._summary if entry.key_kind == kind
        ]
        if not entries:
            return F.lit(False)
        if "slots" in entries[0]:
            in_buckets = F.expr(
                f"{_hash_bucket_sql(column)} IN ({', '.join(map(str, entries[0].slots))})"
            )
            predicate = (
                F.col(column).between(entries[0].lowest, entries[0].highest)
                & in_buckets
            )
        else:
            predicate = F.col(column).isin([entry.key_value for entry in entries])
        start_months = [entry.from_month for entry in entries]
        end_months = [entry.to_month for entry in entries]
        if None not in start_months:
            predicate &= F.col(month) >= min(start_months)
        if None not in end_months:
            predicate &= F.col(month) <= max(end_months)
        return predicate


def find_requested_claims(claims: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the claims for each request's biller, servicer or procedure, within optional inclusive month bounds."""
    return (
        Requests(requests)
        .matches(claims, KEY_COLUMN_BY_KIND, MONTH)
        .select("request_id", *CLAIM_COLUMNS)
    )


def _hash_bucket_sql(column: str) -> str:
    return f"pmod(hash({column}), {_NUM_HASH_BUCKETS})"
