"""Size shuffle partitions by estimated memory usage."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

TASK_BYTES = 128 << 20


def repartition_by_memory(
    df: DataFrame, keys: Sequence[str], memory_bytes: int
) -> DataFrame:
    """Repartition by `keys` so that each task handles about `TASK_BYTES` of the estimated total `memory_bytes`.

    Adaptive query execution sizes partitions by compressed shuffle bytes, which overloads tasks when rows compress
    well or fan out downstream. A key is never split across partitions, so each key must have few rows.
    """
    n_partitions = max(
        ceil(memory_bytes / TASK_BYTES), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *keys)
