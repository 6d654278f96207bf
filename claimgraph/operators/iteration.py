"""Iterative DataFrame computation with periodic checkpoints to truncate lineage."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimgraph.scratch import create_snapshot

STEPS_PER_CHECKPOINT = 5


def iterate(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    *,
    max_steps: int | None = None,
    while_any: Column | None = None,
    steps_per_write: int = STEPS_PER_CHECKPOINT,
) -> DataFrame:
    """Apply ``step`` up to ``max_steps`` times, or until no row satisfies ``while_any``.

    Up to ``steps_per_write`` steps run as one Spark plan before the state is checkpointed to shared storage, so
    losing an executor recomputes at most those steps. The condition is only evaluated at checkpoints, so ``step``
    must leave a converged state unchanged. A step that reads its state more than once doubles the plan size, and
    needs a low ``steps_per_write``.
    """
    if max_steps is None and while_any is None:
        raise ValueError("an iteration needs a way to end")
    remaining_steps = math.inf if max_steps is None else max_steps
    metrics = {} if while_any is None else {"unfinished": F.count_if(while_any)}
    snapshot = None
    while remaining_steps > 0:
        for _ in range(min(steps_per_write, remaining_steps)):
            state = step(state)
            remaining_steps -= 1
        previous_snapshot = snapshot
        snapshot = create_snapshot(state, **metrics)
        state = snapshot.rows
        if previous_snapshot:
            previous_snapshot.folder.remove()
        if metrics and not snapshot["unfinished"]:
            break
    return state
