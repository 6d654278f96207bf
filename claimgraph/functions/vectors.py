"""Vector arithmetic on array columns of equal length."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimgraph.functions.numbers import ratio_or_zero


def dot(left: str, right: str) -> Column:
    return _array_sum(F.zip_with(left, right, lambda x, y: x.cast("double") * y))


def cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two vectors, or 0 if either is a zero vector."""
    return ratio_or_zero(dot(left, right), F.sqrt(dot(left, left) * dot(right, right)))


def euclidean_distance(left: str, right: str) -> Column:
    return F.sqrt(_array_sum(F.zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
