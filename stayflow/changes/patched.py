"""Keyed merge-on-read tables, where write cost is proportional to the size of the change.

``<name>_base`` holds the rows as of the last compaction, and each patch appends a directory to
``<name>_changes``. Reads merge the two. ``fold`` compacts them into a new base on demand.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from stayflow.sources.catalog import register_upsert_view
from stayflow.sources.target import Target

_BASE, _CHANGES = "_base", "_changes"
_KEY, _LAST_PATCH = "grain", "last_patch"


@dataclass(frozen=True)
class PatchedTable:
    """A table with one row per non-null key, exposed as a view if the target has a schema."""

    target: Target
    name: str

    @classmethod
    def all_in(cls, target: Target) -> list[PatchedTable]:
        names = (name for name in target.folder().names() if name.endswith(_CHANGES))
        return [
            table
            for name in names
            if (table := cls(target, name[: -len(_CHANGES)])).exists()
        ]

    @property
    def base(self) -> str:
        return self.name + _BASE

    @property
    def changes(self) -> str:
        return self.name + _CHANGES

    def exists(self) -> bool:
        return bool(self.target.find(self.changes) and self.target.find(self.base))

    def create(
        self, df: DataFrame, key: str, comment: str, table_properties: Mapping[str, str]
    ) -> None:
        self.target.write(self.base, df, comment, {**table_properties, _KEY: key})
        changelog_schema = _to_patch_rows(df, 0).schema
        changelog_properties = {**table_properties, _KEY: key, _LAST_PATCH: "0"}
        self.target.clear(
            self.changes,
            changelog_schema,
            f"Changes to {self.base}",
            changelog_properties,
        )
        self.register()

    def read(self) -> DataFrame:
        """Return the current rows. Changes are read first so a concurrent compaction loses none."""
        metadata = self.target.describe(self.changes)
        changes = self.target.read(self.changes)
        base = self.target.read(self.base)
        if not metadata.folders:
            return base
        key = metadata.properties[_KEY]
        unchanged_df = base.join(changes.select(key).distinct(), key, "anti").select(
            *base.columns
        )
        if len(metadata.folders) > 1:
            latest = max_by(struct("*"), "_patch").alias("latest")
            changes = changes.groupBy(key).agg(latest).select("latest.*")
        return unchanged_df.union(
            changes.filter(~col("_removed")).select(*base.columns)
        )

    def patch(self, df: DataFrame) -> None:
        """Upsert rows, or delete them where ``_removed`` is true. Expects one row per key."""
        metadata = self.target.describe(self.changes)
        patch_number = int(metadata.properties[_LAST_PATCH]) + 1
        changes = _to_patch_rows(df, patch_number).select(*metadata.columns.names)
        self.target.append(self.changes, changes, {_LAST_PATCH: str(patch_number)})
        self.register()

    def fold(self) -> None:
        """Compact the changes into the base. Safe to interrupt: reapplying them is idempotent."""
        metadata = self.target.describe(self.changes)
        if metadata.folders:
            self.target.write(self.base, self.read())
            self.target.clear(self.changes, metadata.columns)

    def register(self) -> None:
        """Register a catalog view of the current rows, if the target has a schema."""
        if schema := self.target.schema:
            self.target.register(self.base)
            self.target.register(self.changes)
            key = self.target.describe(self.changes).properties[_KEY]
            qualified_names = (
                f"{schema}.{name}" for name in (self.name, self.base, self.changes)
            )
            register_upsert_view(self.target.spark, *qualified_names, key)


def _to_patch_rows(df: DataFrame, patch_number: int) -> DataFrame:
    is_removed = col("_removed") if "_removed" in df.columns else lit(False)
    return df.withColumns(
        {"_patch": lit(patch_number).cast("bigint"), "_removed": is_removed}
    )
