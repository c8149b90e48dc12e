"""Helpers for running vectorised code in Spark tasks on Arrow batch slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.sources.scratch import materialize

# Vectorised code needs tens of bytes of working memory per byte of text.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 64
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column_name: str = "text") -> Column:
    """Convert nulls to empty strings and replace invalid UTF-8 bytes in a text column."""
    return F.coalesce(F.make_valid_utf8(column_name), F.lit("")).alias(column_name)


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized, non-null `text`."""
    return documents.select(F.col("doc_id").cast("long"), sanitize_text())


def document_key() -> Column:
    """Build a non-null composite join key from the document id and a hash of its text."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, rather than at a later garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and clean up its shuffle files, which downstream steps no longer need."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df)


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` rows with the lowest hashes, so the result does not depend on partitioning."""
    return df.orderBy(F.xxhash64(*df.columns)).limit(limit)


def slice_bounds(
    row_sizes: np.ndarray, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Return (start, end) bounds of consecutive slices, each smaller than `max_bytes` excluding its first row."""
    bucket_ids = np.cumsum(row_sizes + _BYTES_PER_ROW, dtype=np.int64) // max_bytes
    return pairwise(
        [*np.flatnonzero(np.diff(bucket_ids, prepend=-1)).tolist(), len(row_sizes)]
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns (lists or arrays) in `schema` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice of `df`. The function must return columns in `schema` order."""
    return map_batches(
        df, lambda batches: map(func, iter_slices(batches, max_bytes)), schema
    )


def iter_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices based on the byte size of their string and binary columns."""
    for batch in batches:
        row_sizes = np.zeros(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in slice_bounds(row_sizes, max_bytes):
            yield batch[start:end]


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column, for steps that pass other columns through."""

    def process_batch(texts: pa.Array) -> pa.Array:
        bounds = slice_bounds(pc.binary_length(texts).to_numpy())
        results = pa.concat_arrays([func(texts[start:end]) for start, end in bounds])
        _release_memory()
        return results

    _limit_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since each batch sent to Python has several off-heap copies."""
    if not spark.conf.get(_MAX_BATCH_BYTES_CONF, None):
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(8 * SLICE_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory. Reused Python workers would otherwise hold peak allocations that the JVM needs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
