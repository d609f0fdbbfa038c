"""Detect pricing recommendations changed by listing updates, to notify only the affected hosts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stayflow.operators.latest import latest_rows

# Output column name (without its "old_" or "new_" prefix) -> recommendation column.
_COMPARED_COLUMNS = {
    "actual_price": "actual_price",
    "predicted_price": "predicted_optimal_price",
    "recommendation": "pricing_recommendation",
}


def upsert_listings(listings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return ``listings`` with the latest update for each listing upserted."""
    latest_updates = latest_rows(updates, "property_id").select(*listings.columns)
    updated_ids = updates.select("property_id").distinct()
    return listings.join(updated_ids, "property_id", "anti").unionByName(latest_updates)


def find_changed_recommendations(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return listings whose recommendation was added, removed or relabelled between two runs."""
    before, after = (
        df.select("property_id", struct(*_COMPARED_COLUMNS.values()).alias(version))
        for version, df in (("old", old_df), ("new", new_df))
    )
    old_label = col("old.pricing_recommendation")
    new_label = col("new.pricing_recommendation")
    change_type = (
        when(old_label.isNull(), "added")
        .when(new_label.isNull(), "removed")
        .otherwise("relabelled")
    )
    comparison_columns = (
        col(version)[column].alias(f"{version}_{name}")
        for name, column in _COMPARED_COLUMNS.items()
        for version in ("old", "new")
    )
    return (
        before.join(after, "property_id", "full")
        .filter(~old_label.eqNullSafe(new_label))
        .select("property_id", change_type.alias("change_kind"), *comparison_columns)
    )
