"""Non-expiring keyed state for streaming jobs.

The state is a streaming aggregation, so a micro-batch reads and writes only its own keys, and hot keys are partially
aggregated within each task before the shuffle. Spark restores the previous state when a micro-batch is retried.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import union_all

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER_CLASS = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, str],
    passed: DataFrame | None = None,
) -> DataFrame:
    """Return an update-mode stream of the input rows plus one aggregate row (`is_total`) per key in the micro-batch.

    `aggregations` maps columns to aggregate functions, computed over all rows seen so far for each key. This state
    can outgrow the heap, so the session is configured to use RocksDB unless a state store provider is already set.

    The input is scanned twice: once to aggregate and once to pass rows through. If only some rows are needed in the
    output, supply them as `passed` so that the sources of the remaining rows are scanned only once.
    """
    conf = df.sparkSession.conf
    if not conf.get(_STATE_STORE_PROVIDER_KEY, None):
        conf.set(_CHANGELOG_CHECKPOINTING_KEY, "true")
        conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER_CLASS)
    totals = df.groupBy(*keys).agg(
        *(
            F.expr(f"{function}({name}) AS {name}")
            for name, function in aggregations.items()
        )
    )
    passed = df if passed is None else passed
    return union_all(
        [
            passed.withColumn("is_total", F.lit(False)),
            totals.withColumn("is_total", F.lit(True)),
        ]
    )
