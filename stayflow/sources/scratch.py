"""Materialize intermediate DataFrames in the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
from functools import lru_cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stayflow.session import is_local
from stayflow.sources.files import ManagedFolder

_materialized_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if folder := configured_dir or spark.sparkContext.getCheckpointDir():
        return folder
    if is_local(spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Return a unique scratch folder under this application's checkpoint subfolder."""
    return ManagedFolder(
        spark, _application_folder(spark, shared_folder(spark)), prefix
    )


@lru_cache
def _application_folder(spark: SparkSession, shared: str) -> str:
    folder = ManagedFolder(spark, shared, "stayflow")
    folder.remove_at_exit()
    return folder.uri()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and survive executor loss.

    Unlike ``checkpoint()``, Parquet lets downstream steps prune columns and choose join
    strategies based on the actual data size.
    """
    folder = scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.uri())
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.uri())
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_measured(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def release_materialized(rows: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by ``materialize``; otherwise a no-op.

    Iterative jobs call this on their previous state so disk usage does not grow per iteration.
    """
    if folder := _materialized_folders.pop(rows, None):
        folder.remove()
