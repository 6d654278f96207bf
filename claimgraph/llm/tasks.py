"""Handing models and options to tasks."""

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame


class _PickledByValue:
    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast(rows: DataFrame, value: Any) -> Broadcast:
    """Send a value of bounded size to the executors of ``rows``, which need not have this package installed."""
    return rows.sparkSession.sparkContext.broadcast(_PickledByValue(value))


def bind_group_function(
    function: Callable[..., pa.Table], **options: Any
) -> Callable[[pa.Table], pa.Table]:
    """``function`` with its options bound, under the signature by which ``applyInArrow`` recognises its kind."""

    def apply(group: pa.Table) -> pa.Table:
        return function(group, **options)

    return apply
