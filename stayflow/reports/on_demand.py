"""Run an individual report or widget by name against a single stored gold table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from stayflow.plans.refresh import read_refreshed, require_same_sources
from stayflow.plans.tables import PERFORMANCE, PREDICTION
from stayflow.reports import analyst, dashboard
from stayflow.sources.target import Target

# Report or widget name -> (source table, query function).
CATALOGUE = {
    "top_properties_by_revenue": (PERFORMANCE.name, analyst.top_properties_by_revenue),
    "property_type_summary": (PERFORMANCE.name, analyst.property_type_summary),
    "top_destinations": (PERFORMANCE.name, analyst.top_destinations),
    "recommendation_distribution": (
        PREDICTION.name,
        analyst.recommendation_distribution,
    ),
    "high_demand_properties": (PREDICTION.name, analyst.high_demand_properties),
    "kpi_total_revenue": (PERFORMANCE.name, dashboard.kpi_total_revenue),
    "kpi_property_count": (PERFORMANCE.name, dashboard.kpi_property_count),
    "kpi_average_rating": (PERFORMANCE.name, dashboard.kpi_average_rating),
    "revenue_by_type": (PERFORMANCE.name, dashboard.revenue_by_type),
    "property_revenue_table": (PERFORMANCE.name, dashboard.property_revenue_table),
}

# The control total is the sum of the first of these columns present in the result.
_METRIC_COLUMNS = (
    "total_revenue",
    "property_count",
    "predicted_optimal_price",
    "average_rating",
)


class UnknownReportError(LookupError):
    """No report or widget has the requested name."""


def answer(target: Target, name: str) -> DataFrame:
    """Return all rows of the named report or widget in query order, without writing them.

    Raises ``MissingTableError`` before the first refresh, and ``UnfinishedRefreshError`` while a
    refresh has replaced only some of the tables.
    """
    if name not in CATALOGUE:
        raise UnknownReportError(
            f"there is no report {name!r}; choose from {', '.join(CATALOGUE)}"
        )
    table, query = CATALOGUE[name]
    (df,) = read_refreshed(target, table)
    require_same_sources(target, [PERFORMANCE.name, PREDICTION.name])
    return query(df)


def summarize_report(target: Target, name: str) -> DataFrame:
    """Return one row with a report's source table, row and column counts, and control total."""
    report_df = answer(target, name)
    table, _ = CATALOGUE[name]
    metric_col = next(
        column for column in _METRIC_COLUMNS if column in report_df.columns
    )
    return report_df.agg(
        lit(name).alias("report_name"),
        lit(table).alias("source_table"),
        count("*").alias("row_count"),
        lit(len(report_df.columns)).alias("column_count"),
        F.sum(metric_col).cast("double").alias("figure_total"),
    )
