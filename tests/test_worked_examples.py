"""Tests for calendar, quality and pricing jobs on small datasets with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stayflow.pricing import jobs as pricing
from stayflow.quality import jobs as quality
from stayflow.stays import jobs as stays
from stayflow.streaming import jobs as streaming
from tests.compare import assert_same_rows, collect_rows
from tests.datasets import records, write_tables

JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
NEXT_JANUARY = date(2024, 1, 1)
UNDER = "UNDERPRICED"
RIGHT = "OPTIMALLY PRICED"
OVER = "OVERPRICED"


@pytest.fixture(scope="module")
def calendar(tmp_path_factory) -> str:
    """Write source tables for one villa with cross-month, nested, cancelled and repeat stays."""
    created_at = datetime(2023, 1, 20)
    cancelled_at = datetime(2023, 2, 5)
    return write_tables(
        tmp_path_factory.mktemp("calendar"),
        destinations=[{"destination_id": 1}],
        property_listings=records(
            "property_id destination_id property_type base_price created_at",
            (1, 1, "villa", 100, datetime(2022, 1, 1)),
        ),
        bookings=records(
            "booking_id user_id check_in check_out total_amount status updated_at created_at"
            " property_id",
            (
                1,
                7,
                date(2023, 1, 30),
                date(2023, 2, 3),
                400,
                "completed",
                created_at,
                created_at,
                1,
            ),
            (
                2,
                8,
                date(2023, 2, 1),
                date(2023, 2, 2),
                150,
                "completed",
                created_at,
                created_at,
                1,
            ),
            (
                2,
                8,
                date(2023, 2, 1),
                date(2023, 2, 2),
                150,
                "completed",
                created_at,
                created_at,
                1,
            ),
            (
                3,
                9,
                date(2023, 2, 10),
                date(2023, 2, 12),
                90,
                "confirmed",
                created_at,
                created_at,
                1,
            ),
            (
                3,
                9,
                date(2023, 2, 10),
                date(2023, 2, 12),
                90,
                "cancelled",
                cancelled_at,
                created_at,
                1,
            ),
            (
                4,
                7,
                date(2024, 1, 3),
                date(2024, 1, 5),
                100,
                "completed",
                created_at,
                created_at,
                1,
            ),
        ),
        reviews=records(
            "review_id booking_id user_id rating created_at property_id is_deleted",
            (1, 1, 7, 5, datetime(2023, 2, 3), 1, False),
            (2, 1, 6, 4, datetime(2023, 2, 3), 1, False),
            (3, 3, 9, 3, datetime(2023, 5, 3), 1, False),
            (4, 4, 7, 1, datetime(2023, 5, 4), 1, False),
            (5, None, 7, None, None, 1, False),
            (6, 99, 7, None, None, 1, False),
            (7, 1, 7, None, None, 2, False),
        ),
    )


CALENDAR_CASES = {
    stays.overlapping_stays: [
        (1, 1, date(2023, 1, 30), date(2023, 2, 3), 1),
        (2, 1, date(2023, 2, 1), date(2023, 2, 2), 1),
    ],
    stays.property_monthly_occupancy: [
        (1, JANUARY, 2, 2, 2 / 31, 200.0),
        (1, FEBRUARY, 3, 2, 2 / 28, 350.0),
        (1, NEXT_JANUARY, 2, 2, 2 / 31, 100.0),
    ],
    stays.vacancy_gaps: [(1, date(2023, 2, 3), date(2024, 1, 3), 334)],
    stays.idle_properties: [(1, None, 1, date(2024, 1, 5), 543, "OPTIMALLY PRICED")],
    stays.monthly_destination_revenue: [
        (1, JANUARY, 1, 4, 400, None, 400),
        (1, FEBRUARY, 1, 1, 150, None, 550),
        (1, NEXT_JANUARY, 1, 2, 100, 400, 100),
    ],
    stays.segment_realized_rates: [
        ("villa", 1, 3, 75.0, 100.0, 125.0, 650 / 7, 650 / 700)
    ],
    stays.guest_cohort_retention: [
        (JANUARY, 0, 1, 1, 1.0, 400),
        (JANUARY, 12, 1, 1, 1.0, 100),
        (FEBRUARY, 0, 1, 1, 1.0, 150),
    ],
    stays.cancellation_by_lead_time: [
        ("villa", "7-29", 3, 1, 1 / 3, 640, 90),
        ("villa", "90+", 1, 0, 0.0, 100, 0),
    ],
    stays.booking_pace: [
        (1, JANUARY, 0, 1, 4),
        (1, JANUARY, 7, 1, 4),
        *((1, JANUARY, lead_days, 0, 0) for lead_days in (14, 30, 60, 90)),
        (1, FEBRUARY, 0, 1, 1),
        (1, FEBRUARY, 7, 2, 3),
        (1, FEBRUARY, 14, 1, 2),
        *((1, FEBRUARY, lead_days, 0, 0) for lead_days in (30, 60, 90)),
        *((1, NEXT_JANUARY, lead_days, 1, 2) for lead_days in (0, 7, 14, 30, 60, 90)),
    ],
    stays.property_rating_trend: [
        (1, date(2023, 2, 3), 2, 2, 4.5, 4.5),
        (1, date(2023, 5, 3), 1, 3, 4.0, 4.0),
        (1, date(2023, 5, 4), 1, 2, 2.0, 3.25),
    ],
    quality.source_key_audit: [
        ("bookings", 2, 2, 1, "copies", datetime(2023, 1, 20)),
        ("bookings", 3, 2, 2, "conflict", datetime(2023, 2, 5)),
    ],
    quality.review_verification: [
        (1, 1, 1, "verified"),
        (2, 1, 1, "other_guest"),
        (3, 1, 3, "no_stay"),
        (4, 1, 4, "too_early"),
        (5, 1, None, "no_booking"),
        (6, 1, 99, "unknown_booking"),
        (7, 2, 1, "other_property"),
    ],
}

GOLDEN_TABLE_CASES = {
    quality.checkout_expectation_counts: [("valid_checkout", 9, 6, 3, 1, 1, 1)],
    quality.layer_reconciliation: [
        (None, "in_gold", 5, 5, 1000, 0.5),
        (None, "invalid_stay", 3, 3, 150, 0.3),
        (None, "silver_only", 1, 1, 150, 0.1),
        (None, "no_property", 1, 1, 50, 0.1),
    ],
    quality.orphan_reference_audit: [
        ("property_listings.destination_id", 8, 0, 1, 1, 0),
        ("bookings.property_id", 10, 0, 1, 1, 4),
        ("reviews.property_id", 8, 0, 1, 1, 4),
        ("reviews.booking_id", 8, 8, 0, 0, 10),
    ],
    pricing.segment_benchmarks: [
        ("villa", 1, 4, 200.0, 175.0, 225.0),
        ("cabin", 2, 1, 80.0, 80.0, 80.0),
        (None, 2, 1, 90.0, 90.0, 90.0),
        ("loft", 2, 1, None, None, None),
    ],
    pricing.segment_peer_means: [
        (1, "villa", 1, 4, 5.0, 1.25, 4.0),
        (2, "villa", 1, 1, 4.0, 1.25, 4.0),
        (3, "villa", 1, 0, 3.0, 1.25, 4.0),
        (4, "villa", 1, 0, None, 1.25, 4.0),
        (5, "cabin", 2, 0, None, 0.0, None),
        (8, "loft", 2, 0, None, 0.0, None),
    ],
    quality.booking_rule_report: [
        ("valid_checkout", None, 9, 3, 1 / 3),
        ("positive_amount", None, 9, 1, 1 / 9),
        ("known_status", None, 9, 0, 0.0),
        ("within_capacity", None, 9, 9, 1.0),
        ("booked_ahead", None, 9, 9, 1.0),
    ],
    pricing.pricing_rule_scenarios: [
        (scenario, label, listing_count, 0, Decimal(total))
        for scenario, totals in {
            "standard": ("265.20", "274", "344.27"),
            "symmetric_rating_cap": ("265.20", "274", "342.54"),
            "strong_demand": ("326.40", "268", "290.54"),
            "narrow_band": ("265.20", "274", "344.27"),
        }.items()
        for label, listing_count, total in zip(
            (UNDER, RIGHT, OVER), (1, 3, 2), totals, strict=True
        )
    ],
    pricing.repricing_opportunity: [
        (1, UNDER, 1, 8, 800, Decimal("2121.60"), Decimal("1321.60")),
        (1, RIGHT, 1, 2, 400, 388, -12),
        (1, OVER, 2, 0, 0, 0, 0),
        (2, RIGHT, 1, 0, 0, 0, 0),
    ],
    pricing.repricing_rounds: [
        (1, 100, Decimal("265.20"), 1, RIGHT),
        (2, 200, 200, 0, RIGHT),
        (3, 300, Decimal("171.27"), 1, RIGHT),
        (4, 200, 173, 1, RIGHT),
        (5, 80, 80, 0, RIGHT),
        (8, None, None, 0, RIGHT),
    ],
}


@pytest.mark.parametrize("job", CALENDAR_CASES, ids=lambda job: job.__name__)
def test_job_output_on_calendar_dataset(spark, calendar, job):
    assert_same_rows(collect_rows(job(spark, calendar)), CALENDAR_CASES[job])


@pytest.mark.parametrize("job", GOLDEN_TABLE_CASES, ids=lambda job: job.__name__)
def test_job_output_on_golden_dataset(spark, golden, job):
    assert_same_rows(collect_rows(job(spark, golden)), GOLDEN_TABLE_CASES[job])


def test_rejected_bookings_report_first_matching_reason(spark, golden):
    rejected_df = quality.rejected_bookings(spark, golden).select(
        "booking_id", "reject_reason"
    )
    expected_reasons = {
        106: "same_day",
        107: "reversed",
        108: "null_date",
        110: "unknown_property",
    }
    assert sorted(collect_rows(rejected_df)) == list(expected_reasons.items())


def test_profiles_string_numeric_and_all_null_columns(spark, golden):
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(quality.source_column_profile(spark, golden))
    }
    assert profile["property_listings", "property_type"] == (8, 1, 3, 0, 5)
    assert profile["bookings", "total_amount"] == (10, 1, 6, None, None)
    assert profile["reviews", "comment"] == (8, 8, 0, 0, None)


def test_normalizing_property_type_relabels_both_listings(spark, tmp_path):
    listings = records(
        "property_id destination_id property_type base_price",
        (1, 1, "villa", 100),
        (2, 1, "Villa ", 300),
    )
    destinations = [{"destination_id": 1}]
    source = write_tables(
        tmp_path, destinations=destinations, property_listings=listings
    )
    assert sorted(collect_rows(quality.advice_after_cleaning(spark, source))) == [
        (1, "relabelled", 100, 100, 100, 200, RIGHT, UNDER),
        (2, "relabelled", 300, 300, 300, 200, RIGHT, OVER),
    ]


def test_matches_only_nearby_listings_across_antimeridian(spark, tmp_path):
    longitudes = (179.9998, -179.9998, -179.9994, -179.9)
    listings = records(
        "property_id property_longitude property_latitude host_id destination_id property_type"
        " base_price",
        *(
            (n, longitude, 0.0, 1, 1, "hut", 10 * n)
            for n, longitude in enumerate(longitudes, 1)
        ),
    )
    destinations = [{"destination_id": 1}]
    source = write_tables(
        tmp_path, destinations=destinations, property_listings=listings
    )
    groups = sorted(collect_rows(quality.relisted_home_groups(spark, source)))
    assert groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    assert sorted(collect_rows(pricing.nearby_comparables(spark, source))) == [
        (1, 1, 2, 44, 20),
        (1, 2, 3, 89, 30),
        (2, 1, 1, 44, 10),
        (2, 2, 3, 44, 30),
        (3, 1, 2, 44, 20),
        (3, 2, 1, 89, 10),
    ]


def test_price_outliers_flags_only_prices_strictly_outside_iqr_bounds(spark, tmp_path):
    prices = (70, 100, 110, 120, Decimal("150.01"))
    listings = records(
        "property_id base_price destination_id property_type",
        *((property_id, price, 1, "villa") for property_id, price in enumerate(prices)),
    )
    destinations = [{"destination_id": 1}]
    source = write_tables(
        tmp_path, destinations=destinations, property_listings=listings
    )
    actual = collect_rows(pricing.price_outliers(spark, source))
    assert actual == [(4, "villa", 1, prices[4], 100.0, 120.0, "high")]


def test_lag_report_late_count_matches_new_bookings_dropped_by_stream(spark, tmp_path):
    created_at = datetime(2025, 7, 1)
    allowed_lateness = timedelta(hours=72)
    delays = [
        (1, allowed_lateness),
        (2, allowed_lateness + timedelta(seconds=30)),
        (3, timedelta(hours=1)),
        (3, allowed_lateness * 2),
        (4, allowed_lateness * 2),
        (5, allowed_lateness * 2),
    ]
    common_fields = (1, date(2025, 8, 1), date(2025, 8, 2), created_at)
    source = write_tables(
        tmp_path,
        destinations=[{"destination_id": 1}],
        property_listings=records("property_id destination_id", (1, 1)),
        bookings=[{"booking_id": 5}],
        booking_updates=records(
            "booking_id property_id check_in check_out created_at updated_at received_at",
            *(
                (booking_id, *common_fields, created_at + delay, created_at + delay)
                for booking_id, delay in delays
            ),
        ),
    )
    lag_df = quality.update_delivery_lag(spark, source)
    daily_lag_df = lag_df.selectExpr(
        "day(received_on)", "new_records", "late_new_records", "max_first_minutes"
    )
    assert sorted(collect_rows(daily_lag_df)) == [
        (1, 1, 0, 60),
        (4, 2, 1, 4320.5),
        (7, 1, 1, 8640),
    ]
    assert streaming.stream_daily_demand(spark, source).first().new_bookings == 4 - 2


def test_guest_value_scores_use_current_stays_and_overwrite_on_rerun(
    spark, calendar, target
):
    february_scores_df = stays.guest_value_scores(
        spark, calendar, target, report_day=FEBRUARY
    )
    assert collect_rows(february_scores_df) == [
        (7, 1, date(2023, 1, 30), 400, 1, 1, 1, 1)
    ]
    stays.guest_value_scores(spark, calendar, target)
    assert sorted(collect_rows(target.read("guest_value_scores"))) == [
        (7, 2, date(2024, 1, 3), 500, 1, 3, 3, 3),
        (8, 1, FEBRUARY, 150, 1, 1, 1, 1),
    ]


def test_backtest_labels_from_pre_cutoff_data_and_measures_next_quarter(
    spark, tmp_path
):
    april = datetime(2024, 4, 1)
    july = datetime(2024, 7, 1)
    microsecond = timedelta(microseconds=1)
    stay_dates = (date(2024, 12, 1), date(2024, 12, 3))
    source = write_tables(
        tmp_path,
        destinations=[{"destination_id": 1}],
        property_listings=records(
            "property_id created_at destination_id property_type base_price",
            (1, april - microsecond, 1, "villa", 100),
            (2, april - microsecond, 1, "villa", 100),
            (3, april, 1, "villa", 100),
            (4, None, 1, "villa", 9000),
        ),
        bookings=records(
            "booking_id property_id created_at total_amount status check_in check_out",
            (1, 1, april, 200, None, *stay_dates),
            (2, 1, july - microsecond, None, "confirmed", *stay_dates),
            (3, 1, april, 999, "cancelled", *stay_dates),
            (4, 2, july, 50, "confirmed", *stay_dates),
            (5, 2, None, 999, "confirmed", *stay_dates),
        ),
    )
    # By July, property 1 has 3x its segment's average bookings, so its predicted price is 130.
    assert sorted(
        collect_rows(pricing.pricing_backtest(spark, source, april.date(), july.date()))
    ) == [
        (april.date(), "OPTIMALLY PRICED", 2, 1, 2, 4, 200),
        (july.date(), "OVERPRICED", 2, 1, 1, 2, 50),
        (july.date(), "UNDERPRICED", 1, 0, 0, 0, 0),
    ]
