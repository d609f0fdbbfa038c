"""Tests for the medallion layers and reports against hand-computed or brute-force results."""

from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import lit

from stayflow import Sources, Target
from stayflow.layers.performance import gold_property_performance
from stayflow.plans import jobs
from stayflow.plans.refresh import last_run, refresh
from stayflow.pricing.rules import (
    OPTIMAL,
    OVERPRICED,
    UNDERPRICED,
    PricingRules,
    price_label,
)
from stayflow.quality.jobs import rejected_bookings
from stayflow.reports import analyst, dashboard
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import generate_messy_tables, records, write_tables


@pytest.fixture(scope="module")
def stored(spark, golden, tmp_path_factory):
    target = Target(spark, tmp_path_factory.mktemp("stored"))
    refresh(Sources(spark, golden), target)
    return target


def collect_by_property_id(df, *columns):
    return {row[0]: row[1:] for row in collect_rows(df.select("property_id", *columns))}


def test_silver_keeps_all_statuses_and_bookings_of_listings_without_destination(stored):
    nights = dict(
        collect_rows(
            stored.read("silver_bookings").select("booking_id", "nights_stayed")
        )
    )
    assert nights == {101: 3, 102: 2, 103: 1, 104: 2, 105: 2, 109: 1}
    assert stored.read("silver_properties").count() == 7


def test_checkout_rule_counts_null_dates_but_not_orphans(stored):
    assert last_run(stored).rule_counts == {"checked_rows": 9, "valid_checkout": 3}


def test_gold_property_performance_metrics(stored):
    metrics = ("booking_count", "total_revenue", "avg_review_rating", "review_count")
    assert collect_by_property_id(
        stored.read("gold_property_performance"), *metrics
    ) == {
        1: (4, 1200, 5.0, 2),
        2: (1, 800, 4.0, 2),
        3: (0, 0, 3.0, 1),
        **dict.fromkeys((4, 5, 6, 8), (0, 0, None, 0)),
    }


def test_exact_revenue_ignores_reviews(stored):
    inputs = map(
        stored.read, ("silver_properties", "silver_bookings", "bronze_reviews")
    )
    with_revenue_df = gold_property_performance(*inputs, revenue="exact").filter(
        "total_revenue <> 0"
    )
    assert collect_by_property_id(with_revenue_df, "total_revenue") == {
        1: (600,),
        2: (400,),
    }


def test_gold_price_prediction_recommendations_and_benchmarks(stored):
    prediction_df = stored.read("gold_price_prediction")
    scores = ("demand_index", "rating_premium_factor")
    actual = collect_by_property_id(
        prediction_df, *scores, "predicted_optimal_price", "pricing_recommendation"
    )
    assert actual == {
        1: (3.0, 0.2, Decimal("265.20"), UNDERPRICED),
        2: (0.8, 0.0, 194, OPTIMAL),
        3: (0.1, -0.1, Decimal("171.27"), OVERPRICED),
        4: (0.1, 0.0, 173, OVERPRICED),
        5: (1.0, 0.0, 80, OPTIMAL),
        8: (1.0, 0.0, None, OPTIMAL),
    }
    benchmarks = (f"benchmark_{stat}_price" for stat in ("avg", "p25", "p75"))
    assert collect_by_property_id(prediction_df, *benchmarks, "properties_in_segment")[
        1
    ] == (200, 175, 225, 4)


def test_analyst_reports(stored):
    gold_dfs = stored.read("gold_property_performance"), stored.read(
        "gold_price_prediction"
    )
    reports = {
        name: collect_rows(df) for name, df in analyst.build_reports(*gold_dfs).items()
    }
    assert [row[0] for row in reports["top_properties_by_revenue"]] == [
        1,
        2,
        3,
        4,
        5,
        6,
        8,
    ]
    assert [row[0] for row in reports["high_demand_properties"]] == [1]
    assert reports["property_type_summary"][0] == ("villa", 4, 5, 2000, 4.0, 200)
    assert reports["top_destinations"] == [
        ("Lisbon", "Portugal", 4, 5, 2000, 4.0),
        ("Kyoto", "Japan", 3, 0, 0, None),
    ]
    assert reports["recommendation_distribution"] == [
        (OPTIMAL, 3, 140, 137, -3),
        (OVERPRICED, 2, 250, Decimal("172.14"), Decimal("-77.87")),
        (UNDERPRICED, 1, 100, Decimal("265.20"), Decimal("165.20")),
    ]


def test_dashboard_kpis(stored):
    widgets = dashboard.build_widgets(stored.read("gold_property_performance"))
    kpis = [df.first()[0] for name, df in widgets.items() if name.startswith("kpi_")]
    assert kpis == [2000, 7, 4.0]


def test_optimal_price_band_includes_boundaries(spark):
    labels = {"84.99": UNDERPRICED, "85": OPTIMAL, "115": OPTIMAL, "115.01": OVERPRICED}
    label_cols = (
        price_label(lit(Decimal(price)), lit(Decimal(100))) for price in labels
    )
    assert list(spark.range(1).select(*label_cols).first()) == list(labels.values())


def test_duplicate_listing_produces_one_performance_row(spark, tmp_path, target):
    listing = (1, 1, "villa", 100)
    source = write_tables(
        tmp_path,
        destinations=records("destination_id", (1,)),
        property_listings=records(
            "property_id destination_id property_type base_price", listing, listing
        ),
        bookings=records(
            "booking_id property_id check_in check_out total_amount",
            (1, 1, date(2024, 1, 1), date(2024, 1, 2), 100),
        ),
    )
    refresh(Sources(spark, source), target)
    performance_df = target.read("gold_property_performance")
    assert target.read("silver_bookings").count() == 2
    assert collect_rows(performance_df.select("booking_count", "total_revenue")) == [
        (1, 400)
    ]
    assert target.read("gold_price_prediction").count() == 2


def test_pre_aggregation_matches_booking_review_fan_out_join(spark, tmp_path):
    tables = generate_messy_tables()
    tables["property_listings"] += tables["property_listings"][2:30:3]
    listings = tables["property_listings"]
    destination_ids = {row["destination_id"] for row in tables["destinations"]}
    listing_counts = Counter(
        row["property_id"]
        for row in listings
        if row["destination_id"] in destination_ids
    )
    dated_bookings = [
        row for row in tables["bookings"] if row["check_in"] and row["check_out"]
    ]
    valid_bookings = [
        row for row in dated_bookings if row["check_in"] < row["check_out"]
    ]
    active_reviews = [row for row in tables["reviews"] if row["is_deleted"] is False]

    expected = {}
    for property_id, count in listing_counts.items():
        silver_rows = [
            row for row in valid_bookings if row["property_id"] == property_id
        ] * count
        reviews = [row for row in active_reviews if row["property_id"] == property_id]
        joined = list(product(silver_rows or [{}], reviews or [{}])) * count
        expected[property_id] = (
            len({booking["booking_id"] for booking, _ in joined if booking}),
            sum(booking.get("total_amount") or 0 for booking, _ in joined),
            len({review["review_id"] for _, review in joined if review}),
        )
    performance_df = jobs.gold_property_performance(
        spark, write_tables(tmp_path, **tables)
    )
    assert (
        collect_by_property_id(
            performance_df, "booking_count", "total_revenue", "review_count"
        )
        == expected
    )


def test_silver_and_rejected_bookings_reconcile_with_source(spark, messy, target):
    bookings_df = Sources(spark, messy).bookings
    valid_df = jobs.silver_bookings(spark, messy, target).select(bookings_df.columns)
    for _ in range(2):
        rejected_df = rejected_bookings(spark, messy, target).select(
            bookings_df.columns
        )
    assert_same_rows(
        collect_rows(valid_df.union(rejected_df)), collect_rows(bookings_df)
    )


@pytest.mark.parametrize("change", [{"min_demand": 4}, {"demand_weight": "0.123456"}])
def test_invalid_pricing_rules_raise_value_error(change):
    with pytest.raises(ValueError):
        PricingRules(**change)
