"""Dashboard widget queries over the property performance table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, count, count_distinct, grouping

from stayflow.functions.exact import money_sum
from stayflow.operators.ranking import descending_order


def kpi_total_revenue(performance: DataFrame) -> DataFrame:
    """Return the total revenue across all listings."""
    return performance.agg(_total_revenue())


def kpi_property_count(performance: DataFrame) -> DataFrame:
    """Return the exact count of distinct listings."""
    return performance.agg(count_distinct("property_id").alias("property_count"))


def kpi_average_rating(performance: DataFrame) -> DataFrame:
    """Return the unweighted mean of the per-listing average ratings."""
    return performance.agg(_average_rating())


def revenue_by_type(performance: DataFrame) -> DataFrame:
    """Return revenue per property type for the bar chart, in descending order."""
    return (
        performance.groupBy("property_type")
        .agg(_total_revenue())
        .orderBy(chart_order())
    )


def property_revenue_table(performance: DataFrame) -> DataFrame:
    """Return all listings unsorted, since the table widget handles sorting and pagination."""
    return performance.select(
        "title",
        "property_type",
        "country",
        "total_revenue",
        "booking_count",
        "avg_review_rating",
    )


def filter_totals(performance: DataFrame) -> DataFrame:
    """Compute the three KPIs for every type and country filter combination, including "all"."""
    grouping_flags = {"all_types": "property_type", "all_countries": "country"}
    totals = performance.cube(*grouping_flags.values()).agg(
        *(
            (grouping(column) == 1).alias(flag)
            for flag, column in grouping_flags.items()
        ),
        count("*").alias("property_count"),
        _total_revenue(),
        _average_rating(),
    )
    return totals.select(
        *grouping_flags,
        *(name for name in totals.columns if name not in grouping_flags),
    )


def build_widgets(performance: DataFrame) -> dict[str, DataFrame]:
    """Build the five widget DataFrames, keyed by widget name."""
    return {
        "kpi_total_revenue": kpi_total_revenue(performance),
        "kpi_property_count": kpi_property_count(performance),
        "kpi_average_rating": kpi_average_rating(performance),
        "revenue_by_type": revenue_by_type(performance),
        "property_revenue_table": property_revenue_table(performance),
    }


def chart_order() -> list[Column]:
    """Return the sort expressions for the bar chart."""
    return descending_order("total_revenue", "property_type")


def _total_revenue() -> Column:
    return money_sum("total_revenue").alias("total_revenue")


def _average_rating() -> Column:
    return avg("avg_review_rating").alias("average_rating")
