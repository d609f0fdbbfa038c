"""Generic table audits: column profiles, duplicate keys, referential integrity and delivery lag."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    timestamp_diff,
    to_date,
    trim,
    when,
    zeroifnull,
)

from stayflow.operators.quantiles import exact_quantiles


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus string blanks and max length.

    The table is scanned once. Values are shuffled by column and value, and all statistics are
    derived from the value counts. Multiple ``count_distinct`` calls in one aggregation would
    expand each value into a row with a field for every other column and statistic.
    """
    value_cols_by_type = {
        dtype: f"_value_{index}" for index, (_, dtype) in enumerate(df.dtypes)
    }
    value_counts = _value_counts(df, value_cols_by_type)
    profiles = (
        _column_stats(index, name, value_cols_by_type[dtype], dtype == "string")
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    return value_counts.agg(array(*profiles).alias("columns")).select(inline("columns"))


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys and classify their rows as exact copies or conflicting versions."""
    versions = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return (
        versions.groupBy(col(key).alias("record_id"))
        .agg(
            F.sum("_copies").alias("row_count"),
            count("*").alias("version_count"),
            when(count("*") == 1, "copies").otherwise("conflict").alias("finding"),
            F.max("updated_at").alias("last_updated_at"),
        )
        .filter(col("row_count") > 1)
    )


def check_referential_integrity(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return one row counting null and orphaned foreign keys and unreferenced parent keys.

    Both tables are unioned and aggregated by key to avoid a skewed join on hot keys.
    """
    all_keys = child.select(key, lit(True).alias("in_child")).union(
        parent.select(key, lit(False))
    )
    key_stats = all_keys.groupBy(key).agg(
        count_if("in_child").alias("children"), bool_and("in_child").alias("no_parent")
    )
    child_count = col("children")
    has_key = col(key).isNotNull()
    is_orphan = has_key & col("no_parent")
    return key_stats.agg(
        zeroifnull(F.sum(child_count)).alias("child_rows"),
        zeroifnull(F.sum(when(~has_key, child_count))).alias("null_rows"),
        zeroifnull(F.sum(when(is_orphan, child_count))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(has_key & (child_count == 0)).alias("unused_parent_keys"),
    )


def delivery_lag(updates: DataFrame, keys: Sequence[str], late_hours: int) -> DataFrame:
    """Summarize ``updated_at`` to ``received_at`` lag in minutes, by ``keys`` and arrival date.

    ``old_rows`` counts rows received more than ``late_hours`` after their record was *created*.
    """
    lag_minutes = _minutes_since("updated_at")
    count_conditions = {
        "row_count": lit(True),
        "undated_rows": lag_minutes.isNull(),
        "late_rows": lag_minutes > late_hours * 60,
        "old_rows": _minutes_since("created_at") > late_hours * 60,
    }
    return _daily_delays(updates, keys, lag_minutes, "minutes", count_conditions)


def first_arrival_lag(
    updates: DataFrame,
    existing_records: DataFrame,
    keys: Sequence[str],
    late_hours: int,
) -> DataFrame:
    """Summarize lag from ``created_at`` to first arrival of new records, by ``keys`` and date.

    Records in ``existing_records`` are excluded. A new record is late if its minimum lag exceeds
    ``late_hours``, so a stream with that threshold would drop it. Negative lags are ignored.
    """
    record_keys = [*keys, "record_id"]
    lag_minutes = _minutes_since("created_at")
    first_arrivals = updates.groupBy(*record_keys).agg(
        F.min("received_at").alias("received_at"),
        F.min(when(lag_minutes >= 0, lag_minutes)).alias("wait"),
    )
    count_conditions = {
        "new_records": lit(True),
        "late_new_records": col("wait") > late_hours * 60,
    }
    new_records = first_arrivals.join(
        existing_records.select(*record_keys).distinct(), record_keys, "anti"
    )
    return _daily_delays(
        new_records, keys, col("wait"), "first_minutes", count_conditions
    )


def _minutes_since(timestamp_col: str) -> Column:
    return timestamp_diff("MICROSECOND", timestamp_col, "received_at") / 60e6


def _daily_delays(
    df: DataFrame,
    keys: Sequence[str],
    lag_minutes: Column,
    suffix: str,
    count_conditions: dict[str, Column],
) -> DataFrame:
    return exact_quantiles(
        df.withColumn("received_on", to_date("received_at")),
        [*keys, "received_on"],
        lag_minutes,
        {f"median_{suffix}": 50, f"p95_{suffix}": 95, f"max_{suffix}": 100},
        sums={
            name: when(condition, 1).otherwise(0)
            for name, condition in count_conditions.items()
        },
    )


def _value_counts(df: DataFrame, value_cols_by_type: Mapping[str, str]) -> DataFrame:
    """Unpivot into one value column per type, then count ``_copies`` per ``_column`` and value."""

    def build_cell_struct(index: int, name: str, dtype: str) -> Column:
        values = {value_col: lit(None) for value_col in value_cols_by_type.values()} | {
            value_cols_by_type[dtype]: col(name)
        }
        fields = (value.alias(value_col) for value_col, value in values.items())
        return struct(lit(index).alias("_column"), *fields)

    cell_structs = (
        build_cell_struct(index, name, dtype)
        for index, (name, dtype) in enumerate(df.dtypes)
    )
    unpivoted = df.select(inline(array(*cell_structs)))
    return unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("_copies"))


def _column_stats(index: int, name: str, value_col: str, is_string: bool) -> Column:
    """Build an aggregate struct of one column's statistics from the ``_value_counts`` output."""
    in_column = col("_column") == index
    value = when(in_column, col(value_col))
    blank_count = _count_rows_where(trim(value) == "") if is_string else lit(None)
    max_length = F.max(length(value)) if is_string else lit(None)
    return struct(
        lit(name).alias("column_name"),
        _count_rows_where(in_column).alias("row_count"),
        _count_rows_where(in_column & isnull(value_col)).alias("null_count"),
        count(value).alias("distinct_count"),
        blank_count.cast("bigint").alias("blank_count"),
        max_length.cast("int").alias("max_length"),
    )


def _count_rows_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("_copies"))))
