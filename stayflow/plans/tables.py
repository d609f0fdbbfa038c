"""Definitions of the seven tables in a refresh, with their dependencies and metadata."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from stayflow.layers import bronze, silver
from stayflow.layers.performance import Revenue, gold_property_performance
from stayflow.layers.prediction import gold_price_prediction
from stayflow.layers.silver import VALID_CHECKOUT
from stayflow.pricing.rules import PricingRules

OWNERSHIP = {"project": "stayflow", "team": "data_engineering"}


@dataclass(frozen=True)
class RunContext:
    """Settings and data quality metrics shared by all tables in a run."""

    as_of: datetime
    revenue: Revenue
    rules: PricingRules
    rule_counts: Observation = field(default_factory=Observation)


@dataclass(frozen=True)
class LayerTable:
    """A table definition. ``build`` takes a ``RunContext`` and a DataFrame per stored or raw input."""

    name: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    comment: str
    labels: Mapping[str, str]
    id_column: str
    money_column: str | None

    @property
    def layer(self) -> str:
        return self.name.partition("_")[0]

    @property
    def properties(self) -> dict[str, str]:
        return {"quality": self.layer, "layer": self.layer, **OWNERSHIP, **self.labels}


_BRONZE = (
    LayerTable(
        name="bronze_bookings",
        inputs=("bookings",),
        build=lambda context, raw_df: bronze.bronze_bookings(raw_df, context.as_of),
        comment="Booking rows exactly as delivered, with copies and old versions",
        labels={"source": "bookings"},
        id_column="booking_id",
        money_column="total_amount",
    ),
    LayerTable(
        name="bronze_properties",
        inputs=("property_listings",),
        build=lambda context, raw_df: bronze.bronze_properties(raw_df, context.as_of),
        comment="Listings exactly as delivered",
        labels={"source": "property_listings"},
        id_column="property_id",
        money_column="base_price",
    ),
    LayerTable(
        name="bronze_reviews",
        inputs=("reviews",),
        build=lambda context, raw_df: bronze.bronze_reviews(raw_df, context.as_of),
        comment="Review rows exactly as delivered, with the soft-deleted ones",
        labels={"source": "reviews"},
        id_column="review_id",
        money_column=None,
    ),
)

_SILVER = (
    LayerTable(
        name="silver_bookings",
        inputs=("bronze_bookings", "bronze_properties"),
        build=lambda context, *inputs: silver.silver_bookings(
            *inputs, context.rule_counts
        ),
        comment="Stays of at least one night at a known listing, with its type, place and price",
        labels={
            "dq_rule_1": f"{VALID_CHECKOUT.name}: drop row unless {VALID_CHECKOUT.condition}"
        },
        id_column="booking_id",
        money_column="total_amount",
    ),
    LayerTable(
        name="silver_properties",
        inputs=("bronze_properties", "destinations"),
        build=lambda context, *inputs: silver.silver_properties(*inputs),
        comment="Listings at a known destination, with its name, country and state",
        labels={"join": "bronze_properties with destinations, by destination_id"},
        id_column="property_id",
        money_column="base_price",
    ),
)

PERFORMANCE = LayerTable(
    name="gold_property_performance",
    inputs=("silver_properties", "silver_bookings", "bronze_reviews"),
    build=lambda context, *inputs: gold_property_performance(*inputs, context.revenue),
    comment="Bookings, revenue and ratings of every located listing, idle ones included",
    labels={"grain": "property_id"},
    id_column="property_id",
    money_column="total_revenue",
)

PREDICTION = LayerTable(
    name="gold_price_prediction",
    inputs=("gold_property_performance", "silver_properties"),
    build=lambda context, *inputs: gold_price_prediction(
        *inputs, context.rules, context.as_of
    ),
    comment="A proposed price for every listing, and how its listed price compares",
    labels={
        "model_version": "1.0",
        "model_type": "rule_based_pricing",
        "grain": "property_id",
    },
    id_column="property_id",
    money_column="predicted_optimal_price",
)

# Tables in a stage depend only on earlier stages, so they are built concurrently.
STAGES = (_BRONZE, _SILVER, (PERFORMANCE,), (PREDICTION,))
TABLES = {table.name: table for stage in STAGES for table in stage}


def resolve_dependencies(table_names: Iterable[str]) -> set[str]:
    """Return the named tables and their transitive dependencies, including raw sources."""
    required = set(table_names)
    if unknown := sorted(required - TABLES.keys()):
        raise ValueError(f"no such table: {', '.join(unknown)}")
    for table in reversed(TABLES.values()):
        if table.name in required:
            required.update(table.inputs)
    return required
