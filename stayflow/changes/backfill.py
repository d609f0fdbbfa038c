"""Silver bookings partitioned by check-in month, so late data rewrites only affected partitions.

Ingested files are tracked by content digest rather than by name. The digests are committed
atomically with the partitions, so a failure cannot leave the two out of sync.
"""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    from_json,
    input_file_name,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from stayflow.functions.dates import month_start
from stayflow.functions.exact import money_sum_or_zero
from stayflow.layers.bronze import bronze_bookings
from stayflow.layers.silver import silver_bookings
from stayflow.plans.tables import TABLES
from stayflow.sources.scratch import release_materialized, materialize
from stayflow.sources.target import Target

MONTHLY_SILVER = "silver_bookings_by_month"

# Table properties: ingested file count per digest, and backfilled row count per month.
_TAKEN = "late_files"
_ADDED = "late_rows_per_month"


def write_monthly_partitions(
    target: Target,
    bookings: DataFrame,
    listings: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Write the silver bookings partitioned by check-in month."""
    table_spec = TABLES["silver_bookings"]
    silver_df = _to_silver(bookings, listings, as_of)
    properties = {**table_spec.properties, _TAKEN: "{}", _ADDED: "{}"}
    target.write(
        MONTHLY_SILVER, silver_df, table_spec.comment, properties, _check_in_month()
    )


def backfill(
    target: Target,
    late_bookings: DataFrame,
    listings: DataFrame,
    as_of: datetime | None = None,
) -> None:
    """Backfill valid bookings from the files in ``late_bookings`` that are not yet ingested.

    Redelivered files are skipped, even if renamed. Duplicate rows are preserved, whether they occur
    within a file, across different files or in identical files of the same batch.
    """
    ingested_digests = _read_counter_property(target, _TAKEN)
    backfilled_counts = _read_counter_property(target, _ADDED)
    batch_digests, new_files = Counter(), []
    for file, digest in sorted(_file_digests(late_bookings).collect()):
        batch_digests[digest] += 1
        if batch_digests[digest] > ingested_digests[digest]:
            new_files.append(file)
    if not new_files:
        return

    new_bookings = materialize(late_bookings.filter(input_file_name().isin(new_files)))
    new_silver_df = _to_silver(new_bookings, listings, as_of)
    new_counts = Counter(
        dict(new_silver_df.groupBy(_check_in_month().cast("string")).count().collect())
    )
    combined_df = target.read(MONTHLY_SILVER, new_counts.keys()).unionByName(
        new_silver_df
    )
    properties = {
        _TAKEN: json.dumps(ingested_digests | batch_digests),
        _ADDED: json.dumps(backfilled_counts + new_counts),
    }
    target.replace_partitions(
        MONTHLY_SILVER, combined_df, _check_in_month(), new_counts, properties
    )
    release_materialized(new_bookings)


def monthly_report(target: Target) -> DataFrame:
    """Return the totals and cumulative backfilled row count for each monthly partition."""
    backfilled_counts = from_json(
        lit(json.dumps(_read_counter_property(target, _ADDED))), "map<string,bigint>"
    )
    added_rows = zeroifnull(backfilled_counts[col("check_in_month").cast("string")])
    by_month = target.read(MONTHLY_SILVER).groupBy(
        _check_in_month().alias("check_in_month")
    )
    return by_month.agg(
        count("*").alias("row_count"),
        F.sum("nights_stayed").alias("nights"),
        money_sum_or_zero("total_amount").alias("amount"),
    ).select(
        "check_in_month",
        "row_count",
        added_rows.alias("added_rows"),
        "nights",
        "amount",
        (added_rows > 0).alias("rewritten"),
    )


def _file_digests(df: DataFrame) -> DataFrame:
    """Compute a content digest for each input file, independent of row order."""
    row_hash = (
        xxhash64(struct("*").cast("string")).cast("decimal(20,0)").alias("row_hash")
    )
    by_file = df.select(input_file_name().alias("file"), row_hash).groupBy("file")
    return by_file.agg(concat_ws(":", count("*"), F.sum("row_hash")))


def _read_counter_property(target: Target, name: str) -> Counter:
    return Counter(json.loads(target.describe(MONTHLY_SILVER).properties[name]))


def _check_in_month() -> Column:
    return month_start("check_in")


def _to_silver(
    bookings: DataFrame, listings: DataFrame, as_of: datetime | None
) -> DataFrame:
    return silver_bookings(bronze_bookings(bookings, as_of), listings)
