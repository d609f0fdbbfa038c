"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    lit,
    pmod,
    struct,
    xxhash64,
)

from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import materialize_measured

# Composite key for a document across steps. The variant distinguishes texts that share an id.
DOCUMENT_KEY = ["id", "variant"]

SALT_BUCKETS = 256
MAX_BROADCAST_ROWS = 1_000_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(text_col: str) -> Column:
    return coalesce(col(text_col).cast("string"), lit(""))


def to_keyed_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``id``, ``variant`` and ``text``, with the original columns in a ``row`` struct."""
    return docs.select(
        col(id_col).alias("id"),
        xxhash64(text_or_empty(text_col)).alias("variant"),
        text_or_empty(text_col).alias("text"),
        struct("*").alias("row"),
    )


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on id and variant, preserving the original columns."""
    excluded = broadcast_if_small(excluded.select(*DOCUMENT_KEY).distinct())
    return lookup_join(
        to_keyed_documents(docs, id_col, text_col), excluded, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize fixed-width rows and add a broadcast hint if the row count is small enough."""
    materialized, metrics = materialize_measured(df, rows=count("*"))
    return (
        broadcast(materialized)
        if metrics["rows"] <= MAX_BROADCAST_ROWS
        else materialized
    )


def with_salt(df: DataFrame, source_col: str = "id") -> DataFrame:
    """Add a ``salt`` column that spreads each group's rows across tasks to mitigate skew."""
    return df.withColumn(
        "salt", pmod(xxhash64(source_col), lit(SALT_BUCKETS)).cast("int")
    )


def aggregate_salted_groups(
    df: DataFrame,
    keys: Sequence[str],
    **aggs: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Compute group-wide sums, minima or maxima, returning one row per group and salt.

    Joining the result back on the keys and ``salt`` avoids sending a large group to one partition.
    """
    partial_aggs = df.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    group_window = Window.partitionBy(*keys)
    return partial_aggs.withColumns(
        {
            name: agg_fn(col(name)).over(group_window)
            for name, (agg_fn, _) in aggs.items()
        }
    )


def assign_fold(id_col: str, num_folds: int = 5) -> Column:
    """Assign a stable fold in ``[0, num_folds)`` by CRC-32 of the id string; null for null ids."""
    return crc32(col(id_col).cast("string").cast("binary")) % num_folds


def get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a size.

    The JVM and Python each hold several batches off-heap. The setting is not restored, because
    results are evaluated lazily and it must still apply when the caller triggers an action.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


@contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[None]:
    """Use small Arrow batches, and clean up shuffle files eagerly after each step in the block."""
    configure_arrow_batch_size(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
