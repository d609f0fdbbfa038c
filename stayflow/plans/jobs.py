"""Jobs that write the layer tables. Without a ``target`` they use a temporary one.

A job named after a table first rebuilds any stale upstream tables, and returns the stored table.
Revenue mode and pricing rules default to the settings last used for the target.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayflow.layers.performance import Revenue
from stayflow.plans.inventory import control_totals, table_metadata
from stayflow.plans.refresh import refresh, build_temporary_target
from stayflow.pricing.rules import PricingRules
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target


def full_refresh(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
    revenue: Revenue | None = None,
    rules: PricingRules | None = None,
) -> DataFrame:
    """Rebuild all seven tables, or resume an interrupted run, and return their control totals."""
    target = target or Target.temporary(spark)
    refresh(Sources(spark, source), target, as_of=as_of, revenue=revenue, rules=rules)
    return control_totals(target)


def layer_table_metadata(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """List the stored tables with their user-facing comments and properties."""
    return table_metadata(target or build_temporary_target(Sources(spark, source)))


def bronze_bookings(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the raw bookings unchanged, with an ingestion timestamp."""
    return _rebuild_table("bronze_bookings", spark, source, target, as_of)


def bronze_properties(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the raw listings unchanged, with an ingestion timestamp."""
    return _rebuild_table("bronze_properties", spark, source, target, as_of)


def bronze_reviews(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the raw reviews unchanged, with an ingestion timestamp."""
    return _rebuild_table("bronze_reviews", spark, source, target, as_of)


def silver_bookings(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the valid stays, enriched with their listing's type, destination and price."""
    return _rebuild_table("silver_bookings", spark, source, target, as_of)


def silver_properties(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Write the listings, enriched with the name, country and state of their destination."""
    return _rebuild_table("silver_properties", spark, source, target, as_of)


def gold_property_performance(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
    revenue: Revenue | None = None,
) -> DataFrame:
    """Write booking, revenue and rating metrics for every listing with a known destination."""
    return _rebuild_table(
        "gold_property_performance", spark, source, target, as_of, revenue=revenue
    )


def gold_price_prediction(
    spark: SparkSession,
    source: str,
    target: Target | None = None,
    as_of: datetime | None = None,
    rules: PricingRules | None = None,
) -> DataFrame:
    """Write each listing's recommended price and a label comparing the listed price with it."""
    return _rebuild_table(
        "gold_price_prediction", spark, source, target, as_of, rules=rules
    )


def _rebuild_table(
    table_name: str,
    spark: SparkSession,
    source: str,
    target: Target | None,
    as_of: datetime | None,
    revenue: Revenue | None = None,
    rules: PricingRules | None = None,
) -> DataFrame:
    target = target or Target.temporary(spark)
    refresh(Sources(spark, source), target, [table_name], as_of, revenue, rules)
    return target.read(table_name)
