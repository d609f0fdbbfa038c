"""Read raw tables from a directory or the Spark catalog and apply their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from stayflow.session import run_concurrently
from stayflow.sources import schemas
from stayflow.sources.files import Folder

CATALOG_PREFIX = "catalog:"

# Split a backlog into bounded micro-batches so that a failure reprocesses only one of them.
_BATCH_LIMIT = {"maxBytesPerTrigger": 100 * 2**30}
# By default, Spark silently skips new files dated more than a week before the latest file.
_MAX_FILE_AGE = "36500d"


class SourceError(ValueError):
    """A raw table, or one of its declared columns, is missing."""


class Sources:
    """Reader for the raw tables at a given location.

    ``location`` is a directory containing ``<table>.parquet`` files or subdirectories, or
    ``catalog:<schema>`` for tables in a Spark catalog. A table's file listing is cached on first
    read, so every step of a job sees the same snapshot. Create a new instance to pick up new files.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._in_catalog = self.location.startswith(CATALOG_PREFIX)
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    @property
    def bookings(self) -> DataFrame:
        return self.read("bookings")

    @property
    def listings(self) -> DataFrame:
        return self.read("property_listings")

    @property
    def reviews(self) -> DataFrame:
        return self.read("reviews")

    @property
    def destinations(self) -> DataFrame:
        return self.read("destinations")

    def read(self, table: str) -> DataFrame:
        """Read a table and cast it to its declared schema, dropping any extra columns."""
        raw_df = self._raw(table)
        return raw_df.selectExpr(*_schema_cast_expressions(table, raw_df))

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read multiple tables, listing their files and validating their columns concurrently."""
        return run_concurrently(self.spark, self.read, tables)

    def stream(self, table: str, **batch_limit: int) -> DataFrame:
        """Stream a table's declared columns, with an optional limit like ``maxFilesPerTrigger=8``."""
        cast_exprs = _schema_cast_expressions(table, self._raw(table))
        options = {"maxFileAge": _MAX_FILE_AGE, **(batch_limit or _BATCH_LIMIT)}
        reader = self.spark.readStream.options(**options)
        if self._in_catalog:
            return reader.table(self._address(table)).selectExpr(*cast_exprs)
        # Unlike a plain path, a glob can match either a single file or a directory.
        stream_df = reader.schema(schemas.ddl(table)).parquet(
            f"{self.location}/{{{table}.parquet}}"
        )
        return stream_df.select(*schemas.TABLES[table])

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, e.g. for what-if analysis."""
        sources = Sources(self.spark, self.location)
        sources._opened = self._opened
        sources._replaced = {**self._replaced, **overrides}
        return sources

    def signature(self, table: str) -> str:
        """Return a hash that changes when the table's files are added, removed or replaced."""
        hash_inputs: list[object] = sorted(self.read(table).inputFiles())
        if table in self._replaced:
            hash_inputs.append(self._replaced[table].semanticHash())
        if not self._in_catalog:
            hash_inputs.append(Folder(self.spark, self._address(table)).footprint())
        return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()

    def _address(self, table: str) -> str:
        if self._in_catalog:
            return f"{self.location.removeprefix(CATALOG_PREFIX)}.{table}"
        return f"{self.location}/{table}.parquet"

    def _raw(self, table: str) -> DataFrame:
        if table in self._replaced:
            return self._replaced[table]
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def _open(self, table: str) -> DataFrame:
        name_or_path = self._address(table)
        if self._in_catalog and self.spark.catalog.tableExists(name_or_path):
            return self.spark.table(name_or_path)
        if not self._in_catalog and Folder(self.spark, name_or_path).exists():
            return self.spark.read.parquet(name_or_path)
        raise SourceError(f"source table {table} does not exist at {name_or_path}")


def _schema_cast_expressions(table: str, raw_df: DataFrame) -> list[str]:
    actual_types = {name.lower(): dtype for name, dtype in raw_df.dtypes}
    expected_types = schemas.TABLES[table]
    if missing_columns := [name for name in expected_types if name not in actual_types]:
        raise SourceError(
            f"source table {table} lacks the columns {', '.join(missing_columns)}"
        )
    return [
        name if actual_types[name] == dtype else f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in expected_types.items()
    ]
