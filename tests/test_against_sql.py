"""Every job with an exactly defined result agrees with its SQL on realistic, messy and no rows."""

import pytest

from stayflow.changes import jobs as changes
from stayflow.changes import sql as changes_sql
from stayflow.layers import sql as layers_sql
from stayflow.plans import jobs as plans
from stayflow.plans import sql as plans_sql
from stayflow.pricing import jobs as pricing
from stayflow.pricing import sql as pricing_sql
from stayflow.quality import jobs as quality
from stayflow.quality import sql as quality_sql
from stayflow.reports import jobs as reports
from stayflow.reports import sql as reports_sql
from stayflow.session import run_concurrently
from stayflow.stays import jobs as stays
from stayflow.stays import sql as stays_sql
from stayflow.streaming import jobs as streaming
from stayflow.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, connect_duckdb

ORDERED_SQL = {
    reports.top_properties_by_revenue: reports_sql.TOP_PROPERTIES_BY_REVENUE,
    reports.property_type_summary: reports_sql.PROPERTY_TYPE_SUMMARY,
    reports.top_destinations: reports_sql.TOP_DESTINATIONS,
    reports.recommendation_distribution: reports_sql.RECOMMENDATION_DISTRIBUTION,
    reports.high_demand_properties: reports_sql.HIGH_DEMAND_PROPERTIES,
    reports.revenue_by_type: reports_sql.REVENUE_BY_TYPE,
}

EXPECTED_SQL = {
    **ORDERED_SQL,
    plans.bronze_bookings: layers_sql.BRONZE_BOOKINGS,
    plans.bronze_properties: layers_sql.BRONZE_PROPERTIES,
    plans.bronze_reviews: layers_sql.BRONZE_REVIEWS,
    plans.silver_bookings: layers_sql.SILVER_BOOKINGS,
    plans.silver_properties: layers_sql.SILVER_PROPERTIES,
    plans.gold_property_performance: layers_sql.PROPERTY_PERFORMANCE,
    plans.gold_price_prediction: layers_sql.PRICE_PREDICTION,
    plans.full_refresh: plans_sql.CONTROL_TOTALS,
    reports.kpi_total_revenue: reports_sql.TOTAL_REVENUE,
    reports.kpi_property_count: reports_sql.PROPERTY_COUNT,
    reports.kpi_average_rating: reports_sql.AVERAGE_RATING,
    reports.property_revenue_table: reports_sql.PROPERTY_REVENUE_TABLE,
    reports.dashboard_filter_totals: reports_sql.FILTER_TOTALS,
    reports.gold_report_run: reports_sql.REPORT_INDEX,
    reports.dashboard_refresh: reports_sql.DASHBOARD_SUMMARY,
    reports.report_on_demand: reports_sql.ANSWER_RECEIPTS,
    reports.property_performance_exact: reports_sql.EXACT_PERFORMANCE,
    reports.property_true_revenue: reports_sql.REVENUE_OVERSTATEMENT,
    reports.top_properties_per_destination: reports_sql.TOP_EARNERS_PER_DESTINATION,
    reports.revenue_concentration: reports_sql.REVENUE_CONCENTRATION,
    reports.host_portfolios: reports_sql.HOST_PORTFOLIOS,
    pricing.segment_benchmarks: pricing_sql.SEGMENT_BENCHMARKS,
    pricing.segment_peer_means: pricing_sql.SEGMENT_PEER_MEANS,
    pricing.price_outliers: pricing_sql.PRICE_OUTLIERS,
    pricing.pricing_rule_scenarios: pricing_sql.PRICING_RULE_SCENARIOS,
    pricing.pricing_backtest: pricing_sql.ADVICE_OUTCOMES,
    pricing.repricing_opportunity: pricing_sql.REPRICING_OPPORTUNITY,
    pricing.repricing_rounds: pricing_sql.SETTLED_PRICES,
    pricing.nearby_comparables: pricing_sql.NEARBY_COMPARABLES,
    quality.checkout_expectation_counts: quality_sql.CHECKOUT_COUNTS,
    quality.rejected_bookings: quality_sql.REJECTED_BOOKINGS,
    quality.booking_rule_report: quality_sql.RULE_REPORT,
    quality.layer_reconciliation: quality_sql.LAYER_RECONCILIATION,
    quality.source_column_profile: quality_sql.COLUMN_PROFILE,
    quality.source_key_audit: quality_sql.REPEATED_KEYS,
    quality.orphan_reference_audit: quality_sql.FOREIGN_KEY_HEALTH,
    quality.review_verification: quality_sql.REVIEW_VERDICTS,
    quality.relisted_home_groups: quality_sql.RELISTED_HOME_GROUPS,
    quality.advice_after_cleaning: quality_sql.ADVICE_AFTER_CLEANING,
    quality.update_delivery_lag: quality_sql.DELIVERY_LAG,
    stays.overlapping_stays: stays_sql.OVERLAPPING_STAYS,
    stays.property_monthly_occupancy: stays_sql.MONTHLY_OCCUPANCY,
    stays.vacancy_gaps: stays_sql.VACANCY_GAPS,
    stays.idle_properties: stays_sql.IDLE_PROPERTIES,
    stays.monthly_destination_revenue: stays_sql.MONTHLY_DESTINATION_REVENUE,
    stays.segment_realized_rates: stays_sql.REALIZED_RATES,
    stays.guest_cohort_retention: stays_sql.COHORT_RETENTION,
    stays.guest_value_scores: stays_sql.GUEST_VALUES,
    stays.cancellation_by_lead_time: stays_sql.CANCELLATIONS,
    stays.booking_pace: stays_sql.BOOKING_PACE,
    stays.property_rating_trend: stays_sql.RATING_TREND,
    changes.current_bookings: changes_sql.CURRENT_BOOKINGS,
    changes.booking_upsert: changes_sql.BOOKING_CHANGES,
    changes.review_upsert: changes_sql.ACTIVE_MERGED_REVIEWS,
    changes.listing_history: changes_sql.LISTING_HISTORY,
    changes.booking_price_as_of: changes_sql.PRICES_AT_BOOKING,
    changes.incremental_performance_refresh: changes_sql.CURRENT_PERFORMANCE,
    changes.recommendation_changes: changes_sql.CHANGED_RECOMMENDATIONS,
    changes.silver_bookings_month_backfill: changes_sql.BACKFILLED_MONTHS,
    streaming.stream_silver_bookings: layers_sql.SILVER_BOOKINGS,
    streaming.stream_property_performance: layers_sql.PROPERTY_PERFORMANCE,
    streaming.stream_booking_status: streaming_sql.BOOKING_STATUS,
    streaming.stream_daily_demand: streaming_sql.DAILY_DEMAND,
    streaming.stream_review_matching: streaming_sql.REVIEW_MATCHES,
}


@pytest.mark.parametrize("job", EXPECTED_SQL, ids=lambda job: job.__name__)
def test_job_matches_sql(spark, sample, messy, empty, job):
    def check(source: str) -> None:
        assert_matches_sql(
            job(spark, source), EXPECTED_SQL[job], source, ordered=job in ORDERED_SQL
        )

    run_concurrently(spark, check, [sample, messy, empty])


def test_the_messy_tables_give_every_job_something_to_find(messy):
    connection = connect_duckdb(messy)
    assert all(connection.sql(query).fetchall() for query in EXPECTED_SQL.values())
