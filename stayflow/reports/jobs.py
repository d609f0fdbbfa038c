"""Report and dashboard jobs.

With a ``target``, reports and widgets read only its gold tables and fail if a refresh is
incomplete. Without one, single-report jobs compute directly from the sources, while multi-report
jobs first refresh a temporary target.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stayflow.layers import views
from stayflow.plans.refresh import read_refreshed, build_temporary_target
from stayflow.plans.tables import PERFORMANCE, PREDICTION
from stayflow.pricing.advice import recommend_prices
from stayflow.reports import analyst, dashboard, delivery, hosts, on_demand, revenue
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target


def top_properties_by_revenue(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the top 20 listings by revenue."""
    return analyst.top_properties_by_revenue(_performance(spark, source, target))


def property_type_summary(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return listing and booking counts, revenue, and mean rating and price per property type."""
    return analyst.property_type_summary(_performance(spark, source, target))


def top_destinations(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the top 15 destinations by booking count."""
    return analyst.top_destinations(_performance(spark, source, target))


def recommendation_distribution(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Count the underpriced, fairly priced and overpriced listings."""
    return analyst.recommendation_distribution(_advice(spark, source, target))


def high_demand_properties(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the top 25 listings by demand index (bookings relative to their peers)."""
    return analyst.high_demand_properties(_advice(spark, source, target))


def kpi_total_revenue(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the dashboard's total revenue KPI."""
    return dashboard.kpi_total_revenue(_performance(spark, source, target))


def kpi_property_count(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the dashboard's listing count KPI."""
    return dashboard.kpi_property_count(_performance(spark, source, target))


def kpi_average_rating(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the dashboard's average rating KPI."""
    return dashboard.kpi_average_rating(_performance(spark, source, target))


def revenue_by_type(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return revenue per property type for the dashboard's bar chart."""
    return dashboard.revenue_by_type(_performance(spark, source, target))


def property_revenue_table(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return all listings for the dashboard's table widget."""
    return dashboard.property_revenue_table(_performance(spark, source, target))


def dashboard_filter_totals(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Return the dashboard's KPIs for every combination of type and country filters."""
    return dashboard.filter_totals(_performance(spark, source, target))


def gold_report_run(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Write all five reports alongside the gold tables and return an index of their rows."""
    target = target or build_temporary_target(Sources(spark, source))
    return delivery.report_index(delivery.publish_reports(target))


def dashboard_refresh(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Write all five widget results alongside the gold tables and return a single-row summary."""
    target = target or build_temporary_target(Sources(spark, source))
    return delivery.dashboard_summary(delivery.publish_widgets(target))


def report_on_demand(
    spark: SparkSession, source: str, target: Target | None = None
) -> DataFrame:
    """Run each report and widget individually and return its result size and control total."""
    target = target or build_temporary_target(Sources(spark, source))
    summaries = (
        on_demand.summarize_report(target, name) for name in on_demand.CATALOGUE
    )
    return reduce(DataFrame.union, summaries)


def property_performance_exact(spark: SparkSession, source: str) -> DataFrame:
    """Build the performance table with booking revenue summed without review join fan-out."""
    return views.build_property_performance(Sources(spark, source), revenue="exact")


def property_true_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Return the difference between reported and true revenue for each listing."""
    return revenue.revenue_overstatement(
        views.build_listing_activity(Sources(spark, source))
    )


def top_properties_per_destination(spark: SparkSession, source: str) -> DataFrame:
    """Return each destination's top 20 listings by revenue, with their share of its total."""
    return revenue.top_earners_per_destination(views.booked(Sources(spark, source)))


def revenue_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Rank all listings by revenue, with the cumulative share of the total."""
    return revenue.revenue_concentration(views.booked(Sources(spark, source)))


def host_portfolios(spark: SparkSession, source: str) -> DataFrame:
    """Return portfolio size, bookings, average rating and mispriced listing counts per host."""
    return hosts.host_portfolios(
        recommend_prices(views.build_listing_activity(Sources(spark, source)))
    )


def _performance(spark: SparkSession, source: str, target: Target | None) -> DataFrame:
    if target:
        return read_refreshed(target, PERFORMANCE.name)[0]
    return views.build_property_performance(Sources(spark, source))


def _advice(spark: SparkSession, source: str, target: Target | None) -> DataFrame:
    if target:
        return read_refreshed(target, PREDICTION.name)[0]
    return views.build_price_recommendations(Sources(spark, source))
