"""Table storage for a single environment, with atomic commits.

Overwriting a Parquet folder leaves it empty or incomplete if the job fails. Each write therefore
goes to a new folder and is then committed by adding a manifest of the table's current folders::

    <root>/<table>/data-<id>/part-*.parquet
    <root>/<table>/data-<id>/_part=2025-07-01/part-*.parquet      (partitioned tables)
    <root>/<table>/_published/000000001.json

Readers see either the old or the new version, never a mix. Only one job may write to a table at
a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayflow.sources.catalog import register_folders, register_table
from stayflow.sources.files import Folder, ManagedFolder
from stayflow.sources.scratch import scratch_folder

_PARTITION_COLUMN = "_part"
_UNPARTITIONED = ""
# Used unless the session sets a codec. Tables are about a third smaller than with Spark's default.
_CODEC = "zstd"


class MissingTableError(LookupError):
    """Raised when a requested table has not been written yet."""


@dataclass(frozen=True)
class StoredTable:
    """Table metadata stored in a manifest. ``folders`` maps each partition to its folder."""

    comment: str = ""
    properties: dict[str, str] = field(default_factory=dict)
    schema: dict = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def is_appended(self) -> bool:
        """Whether the table has appended folders, which are keyed by folder name, not partition."""
        return any(name == folder for name, folder in self.folders.items())

    @property
    def top_folders(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders.values()}


class Target:
    """A store of named Parquet tables under ``root``.

    If ``schema`` is set, tables are also registered in that Spark catalog schema for SQL users and
    dashboards: with their comment and properties, or as a view if they span multiple folders.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, str(root)).uri()
        self.schema = schema
        self._made: dict[str, ManagedFolder] = {}
        self._retired: list[ManagedFolder] = []

    @classmethod
    def temporary(cls, spark: SparkSession) -> Target:
        """Create an empty target in the shared checkpoint folder, removed on application exit."""
        return cls(spark, scratch_folder(spark, "target").uri())

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def folder(self, *parts: str) -> Folder:
        return Folder(self.spark, self.path(*parts))

    def tables(self) -> list[str]:
        return [name for name in self.folder().names() if self.find(name)]

    def find(self, table: str) -> StoredTable | None:
        manifest = self.folder(table, "_published").last_record()
        return StoredTable(**manifest) if manifest else None

    def describe(self, table: str) -> StoredTable:
        if metadata := self.find(table):
            return metadata
        raise MissingTableError(
            f"table {table} is not in {self.root} yet; refresh it first"
        )

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally limited to the given partitions."""
        metadata = self.describe(table)
        selected = (
            metadata.folders.keys()
            if partitions is None
            else metadata.folders.keys() & partitions
        )
        paths = [self.path(table, metadata.folders[name]) for name in sorted(selected)]
        return self.spark.read.schema(metadata.columns).parquet(*paths)

    def write(
        self,
        table: str,
        df: DataFrame,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
        partition: Column | None = None,
    ) -> None:
        """Create or overwrite the table, keeping its comment and properties unless overridden.

        ``partition`` must be a non-null, low-cardinality expression, such as a month.
        """
        folders = self._write_files(table, df, partition)
        self._publish(table, df.schema, folders, comment, properties)

    def clear(
        self,
        table: str,
        columns: StructType,
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty table, or truncate it if it exists."""
        self._publish(table, columns, {}, comment, properties)

    def append(
        self, table: str, df: DataFrame, properties: Mapping[str, str] | None = None
    ) -> None:
        """Atomically append ``df`` to the table as a new data folder."""
        (data_folder,) = self._write_files(table, df, None).values()
        metadata = self.describe(table)
        self._publish(
            table,
            metadata.columns,
            {**metadata.folders, data_folder: data_folder},
            None,
            properties,
        )

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        partition_names: Iterable[str],
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched."""
        partition_names = set(partition_names)
        written = self._write_files(table, df, partition)
        if unexpected := sorted(written.keys() - partition_names):
            raise ValueError(
                f"rows of {table} fall outside the replaced partitions: {unexpected}"
            )
        unchanged = {
            name: folder
            for name, folder in self.describe(table).folders.items()
            if name not in partition_names
        }
        self._publish(table, df.schema, {**unchanged, **written}, None, properties)

    def stream_folder(
        self,
        table: str,
        columns: StructType,
        comment: str,
        properties: Mapping[str, str],
    ) -> str:
        """Declare a table that a streaming file sink appends to, and return the sink's path."""
        self._publish(
            table, columns, {_UNPARTITIONED: "data-stream"}, comment, properties
        )
        return self.path(table, "data-stream")

    def superseded(self, table: str) -> list[str]:
        """List data folders the table no longer references, for a retention policy to expire."""
        in_use = self.describe(table).top_folders
        data_folders = (
            name for name in self.folder(table).names() if name.startswith("data-")
        )
        return [self.path(table, name) for name in data_folders if name not in in_use]

    def expire_own_folders(self) -> None:
        """Delete folders this instance wrote and later superseded, e.g. in a long-running stream.

        This invalidates DataFrames that read from them. Folders from other runs are never deleted.
        """
        while self._retired:
            self._retired.pop().remove()

    def _write_files(
        self, table: str, df: DataFrame, partition: Column | None
    ) -> dict[str, str]:
        folder = ManagedFolder(self.spark, self.path(table), "data")
        self._made[data_folder := folder.name] = folder
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", _CODEC)
        if partition is None:
            df.write.parquet(self.path(table, data_folder), compression=codec)
            return {_UNPARTITIONED: data_folder}
        # Rebalance to avoid many small files while still splitting large partitions.
        rebalanced_df = df.withColumn(_PARTITION_COLUMN, partition.cast("string")).hint(
            "rebalance", _PARTITION_COLUMN
        )
        rebalanced_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            self.path(table, data_folder), compression=codec
        )
        partition_folders = (
            name
            for name in self.folder(table, data_folder).names()
            if name.startswith(f"{_PARTITION_COLUMN}=")
        )
        return {
            unquote(name.partition("=")[2]): f"{data_folder}/{name}"
            for name in partition_folders
        }

    def _publish(
        self,
        table: str,
        columns: StructType,
        folders: dict[str, str],
        comment: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        previous = self.find(table) or StoredTable()
        metadata = StoredTable(
            comment=previous.comment if comment is None else comment,
            properties={**previous.properties, **(properties or {})},
            schema=columns.jsonValue(),
            folders=folders,
        )
        self.folder(table, "_published").append_record(asdict(metadata))
        superseded = previous.top_folders - metadata.top_folders
        self._retired.extend(
            self._made.pop(name) for name in superseded if name in self._made
        )
        self.register(table)

    def register(self, table: str) -> None:
        """Register the table's current snapshot in the catalog, if this target has a schema."""
        if not self.schema:
            return
        metadata = self.describe(table)
        qualified_name = f"{self.schema}.{table}"
        locations = [self.path(table, folder) for folder in metadata.folders.values()]
        if metadata.folders.keys() == {_UNPARTITIONED}:
            register_table(
                self.spark,
                qualified_name,
                metadata.columns,
                *locations,
                metadata.comment,
                metadata.properties,
            )
        else:
            register_folders(
                self.spark,
                qualified_name,
                metadata.columns,
                locations,
                metadata.comment,
            )


def get_partition_names(df: DataFrame, partition: Column) -> set[str]:
    """Return the distinct partition values in ``df`` as strings."""
    return {row[0] for row in df.select(partition.cast("string")).distinct().collect()}
