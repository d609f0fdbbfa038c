"""Diff the stored tables to review a release or new source data before it is promoted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stayflow.operators.differences import diff_records
from stayflow.plans.refresh import read_refreshed, require_same_sources
from stayflow.plans.tables import TABLES
from stayflow.session import run_concurrently
from stayflow.sources.target import Target

# Excluded from the diff because they change on every run.
RUN_TIMESTAMP_COLUMNS = ("_ingested_at", "_computed_at")


def compare_targets(old: Target, new: Target) -> DataFrame:
    """Return the union of ``diff_records`` for all seven tables, tagged with ``table_name``.

    Both targets must hold a finished refresh, and neither is written to.
    """
    old_tables = _read_refreshed_tables(old)
    new_tables = _read_refreshed_tables(new)

    def diff_table(name: str) -> DataFrame:
        diff_df = diff_records(
            old_tables[name], new_tables[name], TABLES[name].id_column
        )
        return diff_df.select(lit(name).alias("table_name"), "*")

    return reduce(DataFrame.union, run_concurrently(old.spark, diff_table, TABLES))


def _read_refreshed_tables(target: Target) -> dict[str, DataFrame]:
    dfs = read_refreshed(target, *TABLES)
    require_same_sources(target, TABLES)
    return {
        name: df.drop(*RUN_TIMESTAMP_COLUMNS)
        for name, df in zip(TABLES, dfs, strict=True)
    }
