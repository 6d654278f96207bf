"""Helpers to avoid re-evaluating expensive parsing expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so that downstream filters read its result instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter that references it, but stops at a generator.
    """
    return F.explode(F.array(expression))
