"""Tests for the daily refresh: reruns, restarts after failure, and reads of its output tables."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import unix_seconds

from stayflow import Sources, Target
from stayflow.plans import jobs
from stayflow.plans.inventory import control_totals
from stayflow.plans.refresh import (
    RefreshError,
    UnfinishedRefreshError,
    last_run,
    refresh,
)
from stayflow.plans.sql import CONTROL_TOTALS
from stayflow.plans.tables import TABLES
from stayflow.pricing.rules import PricingRules
from stayflow.reports import jobs as reports
from stayflow.reports import sql as reports_sql
from stayflow.sources.inputs import SourceError
from stayflow.sources.target import MissingTableError
from tests.compare import assert_matches_sql, collect_rows
from tests.datasets import append_source_file, build_golden_tables, write_tables
from tests.outages import FailingTarget
from tests.test_against_sql import EXPECTED_SQL

RUN_TIME = datetime(2025, 7, 1, 6, tzinfo=UTC)


@pytest.fixture(scope="module")
def refreshed(spark, golden, messy, tmp_path_factory):
    """Return a target refreshed from the golden dataset and then from the messy dataset."""
    target = Target(spark, tmp_path_factory.mktemp("refreshed"), schema="dev")
    refresh(Sources(spark, golden), target)
    refresh(Sources(spark, messy), target, as_of=RUN_TIME)
    return target


def test_refresh_overwrites_previous_data(refreshed, messy):
    assert_matches_sql(control_totals(refreshed), CONTROL_TOTALS, messy)


def test_all_rows_have_run_timestamp(spark, refreshed):
    for name in TABLES.keys() - {"gold_property_performance"}:
        df = spark.table(f"dev.{name}")
        timestamps_df = df.select(unix_seconds(df.columns[-1])).distinct()
        assert collect_rows(timestamps_df) == [(RUN_TIME.timestamp(),)]


def test_layer_table_metadata(spark, messy, refreshed):
    metadata_rows = jobs.layer_table_metadata(spark, messy, refreshed).collect()
    tables = {row.table_name: row for row in metadata_rows}
    assert [row.column_count for row in metadata_rows] == [11, 14, 10, 15, 18, 14, 22]
    for name, row in tables.items():
        assert row.quality == row.layer == name.partition("_")[0]
        assert row.table_comment and (row.team, row.project) == (
            "data_engineering",
            "stayflow",
        )
        assert row.grain == ("property_id" if row.layer == "gold" else None)
    assert [row.source for row in metadata_rows[:4]] == [
        "bookings",
        "property_listings",
        "reviews",
        None,
    ]
    rule = "valid_checkout: drop row unless check_out > check_in"
    assert tables["silver_bookings"].dq_rule_1 == rule
    assert (
        "bronze_properties with destinations" in tables["silver_properties"].join_note
    )
    assert tables["gold_price_prediction"][-2:] == ("1.0", "rule_based_pricing")


def test_reports_and_widgets_read_target_instead_of_sources(
    spark, empty, messy, refreshed
):
    index_df = reports.gold_report_run(spark, empty, refreshed)
    summary_df = reports.dashboard_refresh(spark, empty, refreshed)
    report_df = (
        refreshed.read("report_top_destinations").orderBy("row_no").drop("row_no")
    )
    widget_df = refreshed.read("widget_property_revenue_table")
    assert_matches_sql(index_df, reports_sql.REPORT_INDEX, messy)
    assert_matches_sql(summary_df, reports_sql.DASHBOARD_SUMMARY, messy)
    assert_matches_sql(report_df, reports_sql.TOP_DESTINATIONS, messy, ordered=True)
    assert_matches_sql(widget_df, reports_sql.PROPERTY_REVENUE_TABLE, messy)


@pytest.mark.parametrize("job", [reports.gold_report_run, reports.dashboard_refresh])
def test_reports_require_prior_refresh(spark, messy, target, job):
    with pytest.raises(MissingTableError, match="refresh it first"):
        job(spark, messy, target)


@pytest.mark.parametrize(
    "name",
    """top_properties_by_revenue property_type_summary top_destinations recommendation_distribution
    high_demand_properties kpi_total_revenue kpi_property_count kpi_average_rating revenue_by_type
    property_revenue_table dashboard_filter_totals""".split(),
)
def test_report_with_target_reads_only_gold_tables(spark, messy, refreshed, name):
    job = getattr(reports, name)
    result_df = job(spark, "/no/such/source", refreshed)
    assert all("/gold_" in file for file in result_df.inputFiles())
    assert_matches_sql(result_df, EXPECTED_SQL[job], messy)


def test_reports_reject_gold_tables_from_different_refreshes(
    spark, golden, messy, target
):
    refresh(Sources(spark, golden), target)
    with pytest.raises(RefreshError):
        refresh(Sources(spark, messy), FailingTarget(target, "gold_price_prediction"))
    for job in (
        reports.gold_report_run,
        reports.dashboard_refresh,
        reports.high_demand_properties,
    ):
        with pytest.raises(UnfinishedRefreshError, match="failed"):
            job(spark, messy, target)

    jobs.bronze_reviews(spark, messy, target)
    with pytest.raises(UnfinishedRefreshError, match="different sources"):
        reports.gold_report_run(spark, messy, target)
    jobs.gold_price_prediction(spark, messy, target)
    assert last_run(target).built == ["gold_price_prediction"]
    index_df = reports.gold_report_run(spark, messy, target)
    assert_matches_sql(index_df, reports_sql.REPORT_INDEX, messy)


def test_single_table_rebuild_preserves_revenue_mode_and_rules(spark, tmp_path, target):
    source = write_tables(tmp_path / "source", **build_golden_tables())
    zero_weight_rules = PricingRules(demand_weight=0, premium_weight=0)
    refresh(Sources(spark, source), target, revenue="exact", rules=zero_weight_rules)
    append_source_file(source, "bookings", build_golden_tables()["bookings"])

    prediction_df = jobs.gold_price_prediction(spark, source, target)
    assert "gold_property_performance" in last_run(target).built
    assert collect_rows(reports.kpi_total_revenue(spark, source, target)) == [(2000,)]
    assert (
        prediction_df.filter("property_id = 1").first().predicted_optimal_price == 200
    )


def test_refresh_writes_nothing_when_source_is_missing(spark, tmp_path, target):
    append_source_file(tmp_path, "bookings", [])
    with pytest.raises(SourceError):
        refresh(Sources(spark, tmp_path), target)
    assert target.folder().names() == []


def test_restart_reuses_only_tables_completed_by_failed_run(
    spark, golden, messy, target
):
    refresh(Sources(spark, golden), target)
    for failing_table in (
        "bronze_reviews",
        "silver_properties",
        "gold_property_performance",
    ):
        with pytest.raises(RefreshError, match=failing_table):
            refresh(Sources(spark, messy), FailingTarget(target, failing_table))
        assert last_run(target).status == "failed"
        assert target.read("gold_property_performance").count() == 7

    run = refresh(Sources(spark, messy), Target(spark, target.root))
    assert run.status == "finished"
    assert run.built == ["gold_property_performance", "gold_price_prediction"]
    assert run.rule_counts["checked_rows"] > run.rule_counts["valid_checkout"] > 0
    assert_matches_sql(control_totals(target), CONTROL_TOTALS, messy)


def test_restart_rebuilds_from_scratch_when_source_changes(spark, tmp_path, target):
    source = write_tables(tmp_path, **build_golden_tables())
    requested_tables = ["silver_bookings"]
    with pytest.raises(RefreshError):
        refresh(
            Sources(spark, source),
            FailingTarget(target, "silver_bookings"),
            requested_tables,
        )
    append_source_file(source, "bookings", build_golden_tables()["bookings"])

    assert refresh(Sources(spark, source), target, requested_tables).kept == []
    assert target.read("silver_bookings").count() == 12


def test_environments_are_isolated(spark, golden, empty, tmp_path):
    production = Target(spark, tmp_path / "prod")
    staging = Target(spark, tmp_path / "uat")
    jobs.bronze_bookings(spark, golden, production)
    assert jobs.bronze_bookings(spark, empty, staging).count() == 0
    assert production.read("bronze_bookings").count() == 10
