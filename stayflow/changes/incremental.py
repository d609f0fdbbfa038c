"""Incremental refresh of the performance table, recomputing only the affected listings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from stayflow.changes.merge import (
    BOOKINGS,
    LISTINGS,
    REVIEWS,
    MergePlan,
    plan_merge,
    initialize_from_snapshot,
)
from stayflow.changes.patched import PatchedTable
from stayflow.layers.performance import (
    with_activity_metrics,
    select_performance_columns,
)
from stayflow.layers.silver import join_destinations, filter_valid_bookings
from stayflow.operators.joins import lookup_join
from stayflow.plans.tables import PERFORMANCE
from stayflow.session import run_concurrently
from stayflow.sources.inputs import Sources
from stayflow.sources.scratch import materialize
from stayflow.sources.target import Target

# Separate from the daily table, which counts every raw row rather than one version per record.
CURRENT_PERFORMANCE = "current_property_performance"

_INPUT_TABLES = (LISTINGS, BOOKINGS, REVIEWS)


def get_performance_table(target: Target) -> PatchedTable:
    return PatchedTable(target, CURRENT_PERFORMANCE)


def initialize(sources: Sources, target: Target) -> None:
    """Create the current listings, bookings, reviews and performance tables if missing."""
    run_concurrently(
        target.spark,
        lambda t: initialize_from_snapshot(target, t, sources.read(t.snapshot)),
        _INPUT_TABLES,
    )
    if not get_performance_table(target).exists():
        inputs = (table.stored_in(target).read() for table in _INPUT_TABLES)
        performance_df = _performance(*inputs, sources.destinations)
        comment = "Bookings, revenue and ratings per listing, from each record's current version"
        get_performance_table(target).create(
            performance_df, "property_id", comment, PERFORMANCE.properties
        )


def apply_updates(
    target: Target, updates: Mapping[str, DataFrame], destinations: DataFrame
) -> None:
    """Merge the three update tables, keyed by name, and recompute the affected listings.

    The performance table is patched before the merges are committed. If the job fails in between,
    the next run detects the same changes again; committing first would lose them.
    """
    merge_plans = run_concurrently(
        target.spark,
        lambda table: plan_merge(target, table, updates[table.updates]),
        _INPUT_TABLES,
    )
    if not any(plan.size for plan in merge_plans):
        return
    affected_ids = materialize(find_affected_listings(merge_plans))
    inputs = (
        plan.applied_to(
            lookup_join(plan.stored.read(), affected_ids, ["property_id"], "semi")
        )
        for plan in merge_plans
    )
    recomputed_df = _performance(*inputs, destinations).withColumn(
        "_removed", lit(False)
    )
    changes = affected_ids.join(recomputed_df, "property_id", "left").fillna(
        {"_removed": True}
    )
    get_performance_table(target).patch(changes)
    run_concurrently(target.spark, MergePlan.commit, merge_plans)


def find_affected_listings(merge_plans: list[MergePlan]) -> DataFrame:
    """Return the listing IDs referenced by the old or new version of any changed record."""
    property_id = explode(array("property_id", "_replaced.property_id")).alias(
        "property_id"
    )
    affected_ids = reduce(
        DataFrame.union, (plan.changes.select(property_id) for plan in merge_plans)
    )
    return affected_ids.dropna().distinct()


def _performance(
    listings: DataFrame,
    bookings: DataFrame,
    reviews: DataFrame,
    destinations: DataFrame,
) -> DataFrame:
    enriched_listings = join_destinations(listings, destinations)
    return select_performance_columns(
        with_activity_metrics(
            enriched_listings, filter_valid_bookings(bookings), reviews
        )
    )
