"""Streaming sinks that write to a target and resume from a checkpoint stored with the table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayflow.session import is_local
from stayflow.sources.target import Target

# Ids are retained indefinitely, so store state on disk rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the stream's schema, for creating tables up front."""
    return stream.sparkSession.createDataFrame([], stream.schema).limit(0)


def append_to_table(
    stream: DataFrame,
    target: Target,
    table: str,
    comment: str,
    properties: Mapping[str, str],
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream to a table. Spark's file sink commits each batch exactly once."""
    output_dir = target.stream_folder(table, stream.schema, comment, properties)
    return _start_query(
        stream.writeStream.format("parquet").option("path", output_dir),
        target,
        table,
        every,
    )


def update_table(
    stream: DataFrame,
    target: Target,
    table: str,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of new or changed rows to ``apply_batch``, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(apply_batch)
    return _start_query(writer, target, table, every)


def _start_query(
    writer: DataStreamWriter, target: Target, table: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. "1 minute"), or availableNow if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", target.path(table, "_stream")
    )
    # A query copies the session config on start, so the defaults can be unset afterwards.
    conf = target.spark.conf
    with _QUERY_START_LOCK:
        defaults = _get_state_defaults(target.spark)
        try:
            for key, value in defaults.items():
                conf.set(key, value)
            return writer.start()
        finally:
            for key in defaults:
                conf.unset(key)


def _get_state_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for the state store settings that the session has not set."""
    defaults = dict(STATE_SETTINGS)
    if is_local(spark.sparkContext.master):
        # State partitions are never coalesced, and 200 state stores are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
