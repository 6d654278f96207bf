"""Counts, ratios and sizes that behave the same whether or not the session runs in ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024


def sum_or_zero(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if the denominator is positive, otherwise 0."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    ).otherwise(0.0)


def positive_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio if both the numerator and denominator are positive, otherwise 0."""
    return F.when(numerator > 0, ratio_or_zero(numerator, denominator)).otherwise(0.0)


def bytes_to_mb(size_bytes: Column) -> Column:
    return size_bytes / BYTES_PER_MB


def to_exact_decimal(count: Column) -> Column:
    """Cast a count to decimal so that two ratios can be compared exactly by cross-multiplication."""
    return count.cast("decimal(19,0)")


def checked_cast_int(column: str) -> Column:
    """Cast a count to a 32-bit integer, failing the job on overflow instead of wrapping around."""
    int_value = F.col(column).try_cast("int")
    error_message = F.concat(
        F.lit(f"{column} does not fit 32 bits: "), F.col(column).cast("string")
    )
    return F.when(
        int_value.isNull() & F.col(column).isNotNull(), F.raise_error(error_message)
    ).otherwise(int_value)
