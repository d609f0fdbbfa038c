"""Run report and widget queries on a target's tables and write the results back to it."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from stayflow.operators.ranking import top_k
from stayflow.plans.refresh import read_refreshed
from stayflow.plans.tables import OWNERSHIP, PERFORMANCE, PREDICTION, TABLES
from stayflow.reports import analyst, dashboard
from stayflow.session import run_concurrently
from stayflow.sources.target import Target


def publish_reports(target: Target) -> dict[str, DataFrame]:
    """Write each report to ``report_<name>``, with a ``row_no`` that preserves its sort order."""
    reports = analyst.build_reports(
        *read_refreshed(target, PERFORMANCE.name, PREDICTION.name)
    )
    numbered_reports = {}
    for name, df in reports.items():
        row_number = F.row_number().over(Window.orderBy(analyst.report_order(name)))
        numbered_reports[name] = df.select(row_number.alias("row_no"), "*")
    return _write_results(target, "report", numbered_reports)


def report_index(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the published reports into an index of each row's listing or group and sort metric."""
    index_dfs = []
    for name, df in reports.items():
        metric_col, key_col, *_ = analyst.SORT_COLUMNS[name]
        is_listing = key_col == "property_id"
        index_dfs.append(
            df.select(
                lit(name).alias("report_name"),
                "row_no",
                (col(key_col) if is_listing else lit(None))
                .cast("bigint")
                .alias("property_id"),
                (lit(None) if is_listing else col(key_col))
                .cast("string")
                .alias("group_name"),
                col(metric_col).cast("double").alias("sort_value"),
            )
        )
    return reduce(DataFrame.union, index_dfs)


def dashboard_datasets(target: Target) -> dict[str, DataFrame]:
    """Read all seven tables for the widgets, registering them if the target has a schema."""
    for name in TABLES:
        target.register(name)
    return dict(zip(TABLES, read_refreshed(target, *TABLES), strict=True))


def publish_widgets(target: Target) -> dict[str, DataFrame]:
    """Write each widget's full result to ``widget_<name>``."""
    performance = dashboard_datasets(target)[PERFORMANCE.name]
    return _write_results(target, "widget", dashboard.build_widgets(performance))


def dashboard_summary(widgets: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single-row summary of the published widgets."""
    chart = widgets["revenue_by_type"]
    top_type = top_k(chart, dashboard.chart_order(), 1).select(struct("*")).scalar()
    return widgets["kpi_total_revenue"].select(
        "total_revenue",
        widgets["kpi_property_count"].scalar().alias("property_count"),
        widgets["kpi_average_rating"].scalar().alias("average_rating"),
        chart.agg(count("*")).scalar().alias("chart_rows"),
        top_type["property_type"].alias("top_type"),
        top_type["total_revenue"].alias("top_type_revenue"),
        widgets["property_revenue_table"].agg(count("*")).scalar().alias("table_rows"),
    )


def _write_results(
    target: Target, result_type: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    def write_result(name: str) -> DataFrame:
        table = f"{result_type}_{name}"
        target.write(
            table,
            results[name],
            f"Latest result of the {result_type} {name}",
            OWNERSHIP,
        )
        return target.read(table)

    return dict(
        zip(results, run_concurrently(target.spark, write_result, results), strict=True)
    )
