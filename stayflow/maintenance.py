"""Table maintenance for a target. Run only while no other job is writing to it."""

from __future__ import annotations

from stayflow.changes.patched import PatchedTable
from stayflow.sources.target import Target


def compact(target: Target) -> list[str]:
    """Merge stored changes into their tables, and rewrite each appended table as a single folder."""
    rewritten = []
    for table in PatchedTable.all_in(target):
        if target.describe(table.changes).folders:
            table.fold()
            rewritten.append(table.name)
    for name in target.tables():
        if target.describe(name).is_appended:
            target.write(name, target.read(name))
            rewritten.append(name)
    return rewritten


def superseded_folders(target: Target) -> list[str]:
    """List data folders no longer referenced by any table, for a retention policy to delete."""
    return [folder for name in target.tables() for folder in target.superseded(name)]
