"""As-of join: match each row to the latest change at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from stayflow.functions.dates import epoch_minutes
from stayflow.operators.joins import lookup_join
from stayflow.operators.running import max_before, with_running_aggregates


def join_as_of(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    change_time_col: str,
    into: str,
) -> DataFrame:
    """Add a struct column ``into`` with the ``changes`` row in effect for ``key`` at ``time_col``.

    ``changes`` must be unique on ``key`` and ``change_time_col``. Both time columns are timestamps
    without a time zone. The struct is null before the first change, and for a null key or time.

    To avoid joining each row to every change for its key, both inputs are unioned into one timeline
    bucketed by minute. Lookup times before a key's first change are filtered out beforehand.
    """
    payload_cols = [
        name for name in changes.columns if name not in (key, change_time_col)
    ]
    valid_changes = changes.dropna(subset=[key, change_time_col])
    first_changes = valid_changes.groupBy(key).agg(
        F.min(change_time_col).alias("_first_change")
    )
    lookup_times = (
        lookup_join(df.select(key, time_col), first_changes, [key], "inner")
        .filter(col(time_col) >= col("_first_change"))
        .select(key, time_col)
        .distinct()
    )
    timeline = valid_changes.select(
        key,
        col(change_time_col).alias(time_col),
        struct(change_time_col, *payload_cols).alias("_change"),
    ).unionByName(lookup_times, allowMissingColumns=True)
    is_lookup = col("_change").isNull()
    forward_filled = with_running_aggregates(
        timeline,
        [key],
        order=struct(time_col, is_lookup),
        band=epoch_minutes(time_col),
        **{into: max_before(col("_change"))},
    )
    return lookup_join(
        df, forward_filled.filter(is_lookup).drop("_change"), [key, time_col]
    )
