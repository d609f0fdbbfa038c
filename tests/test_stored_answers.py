"""Tests for on-demand reports and target comparisons, which read only stored target tables."""

from pathlib import Path

import pytest

from stayflow import Sources, Target
from stayflow.cli import main
from stayflow.plans.comparison import compare_targets
from stayflow.plans.refresh import RefreshError, UnfinishedRefreshError, refresh
from stayflow.reports import on_demand
from stayflow.reports.sql import TOP_PROPERTIES_BY_REVENUE
from stayflow.sources.target import MissingTableError
from tests.compare import assert_matches_sql, collect_rows
from tests.datasets import append_source_file, build_golden_tables, write_tables
from tests.outages import FailingTarget


@pytest.fixture(scope="module")
def stored(spark, golden, tmp_path_factory) -> Target:
    target = Target(spark, tmp_path_factory.mktemp("stored"))
    refresh(Sources(spark, golden), target)
    return target


def get_file_mtimes(*targets: Target) -> dict[Path, int]:
    roots = (Path(target.root.removeprefix("file:")) for target in targets)
    return {path: path.stat().st_mtime_ns for root in roots for path in root.rglob("*")}


def test_on_demand_report_reads_one_gold_table_and_writes_nothing(stored, golden):
    initial_mtimes = get_file_mtimes(stored)
    for name, (table, _) in on_demand.CATALOGUE.items():
        files = on_demand.answer(stored, name).inputFiles()
        assert {Path(file).parents[1].name for file in files} == {table}
    top_properties_df = on_demand.answer(stored, "top_properties_by_revenue")
    assert_matches_sql(
        top_properties_df, TOP_PROPERTIES_BY_REVENUE, golden, ordered=True
    )
    assert initial_mtimes and get_file_mtimes(stored) == initial_mtimes


def test_rejects_unknown_reports_and_empty_targets(stored, target):
    with pytest.raises(
        on_demand.UnknownReportError, match="choose from top_properties"
    ):
        on_demand.answer(stored, "top_hosts")
    with pytest.raises(MissingTableError, match="refresh it first"):
        on_demand.answer(target, "kpi_total_revenue")
    for pair in ((stored, target), (target, stored)):
        with pytest.raises(MissingTableError, match="refresh it first"):
            compare_targets(*pair)


def test_failed_refresh_is_still_detected_after_partial_refresh(
    spark, stored, target, tmp_path
):
    source = write_tables(tmp_path / "raw", **build_golden_tables())
    refresh(Sources(spark, source), target)
    append_source_file(source, "reviews", [{"review_id": 300}])

    def assert_target_rejected(reason: str) -> None:
        with pytest.raises(UnfinishedRefreshError, match=reason):
            on_demand.answer(target, "high_demand_properties")
        with pytest.raises(UnfinishedRefreshError, match=reason):
            compare_targets(stored, target)

    with pytest.raises(RefreshError):
        refresh(Sources(spark, source), FailingTarget(target, "gold_price_prediction"))
    assert_target_rejected("failed")
    refresh(Sources(spark, source), target, ["bronze_bookings"])
    assert_target_rejected("different sources")


def test_compare_targets_reports_only_changed_values(spark, golden, stored, target):
    refresh(Sources(spark, golden), target, revenue="exact")
    initial_mtimes = get_file_mtimes(stored, target)
    assert sorted(collect_rows(compare_targets(stored, target))) == [
        ("gold_property_performance", 1, "changed", 1, 1, "total_revenue"),
        ("gold_property_performance", 2, "changed", 1, 1, "total_revenue"),
    ]
    assert get_file_mtimes(stored, target) == initial_mtimes


def test_report_and_compare_commands_run_without_source(
    spark, stored, target, tmp_path
):
    report_path = f"{tmp_path}/count"
    diff_path = f"{tmp_path}/changes"
    assert (
        main(
            [
                "report",
                "kpi_property_count",
                "--target",
                stored.root,
                "--output",
                report_path,
            ]
        )
        == 0
    )
    assert collect_rows(spark.read.parquet(report_path)) == [(7,)]
    assert (
        main(
            [
                "compare",
                "--old",
                stored.root,
                "--new",
                stored.root,
                "--output",
                diff_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(diff_path).isEmpty()
    assert main(["compare", "--old", stored.root, "--new", target.root]) == 2
