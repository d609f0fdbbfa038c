"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stayflow import Sources, Target, maintenance
from stayflow.layers import sql as layers_sql
from stayflow.streaming import demand, jobs, matching, performance, silver, sql, status
from tests.compare import assert_matches_sql
from tests.datasets import (
    append_source_file,
    build_golden_tables,
    generate_messy_tables,
    records,
    write_tables,
)
from tests.outages import FailingTarget

STREAMS = {
    jobs.stream_silver_bookings: (silver.TABLE, layers_sql.SILVER_BOOKINGS),
    jobs.stream_property_performance: (
        performance.TABLE,
        layers_sql.PROPERTY_PERFORMANCE,
    ),
    jobs.stream_booking_status: (status.TABLE, sql.BOOKING_STATUS),
    jobs.stream_daily_demand: (demand.TABLE, sql.DAILY_DEMAND),
    jobs.stream_review_matching: (matching.TABLE, sql.REVIEW_MATCHES),
}
STREAMING_SOURCE_TABLES = ("bookings", "reviews", "booking_updates")


@pytest.fixture
def feed(tmp_path):
    """Return a source directory with the static tables. Tests append streaming data in batches."""
    static_tables = {
        name: rows
        for name, rows in generate_messy_tables().items()
        if name not in STREAMING_SOURCE_TABLES
    }
    return write_tables(tmp_path / "source", **static_tables)


def append_source_batch(source: str, batch_index: int, num_batches: int) -> None:
    tables = generate_messy_tables()
    for name in STREAMING_SOURCE_TABLES:
        append_source_file(source, name, tables[name][batch_index::num_batches])


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_micro_batch_replay_is_idempotent(spark, feed, target, job):
    table, expected_sql = STREAMS[job]
    commits_dir = Path(target.path(table, "_stream", "commits").removeprefix("file:"))
    for batch_index in range(3):
        append_source_batch(feed, batch_index, 3)
        result_df = job(spark, feed, target)
        if batch_index == 1:
            # Simulate a crash after the second batch is written but before its checkpoint commit.
            (commits_dir / "1").unlink()
            (commits_dir / ".1.crc").unlink()
    assert_matches_sql(result_df, expected_sql, feed)


@pytest.mark.parametrize(
    ("job", "broken"),
    [
        (jobs.stream_booking_status, status.TABLE),
        (jobs.stream_booking_status, f"{status.VERSIONS.name}_changes"),
        (jobs.stream_daily_demand, demand.TABLE),
        (jobs.stream_property_performance, f"{performance.TABLE}_changes"),
        (jobs.stream_review_matching, matching.REVIEW_DATES_TABLE),
        (jobs.stream_review_matching, matching.TABLE),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    spark, feed, target, job, broken
):
    append_source_batch(feed, 0, 2)
    job(spark, feed, target)
    append_source_batch(feed, 1, 2)
    with pytest.raises(StreamingQueryException, match="outage"):
        job(spark, feed, FailingTarget(target, broken))
    assert_matches_sql(job(spark, feed, target), STREAMS[job][1], feed)


@pytest.mark.parametrize(
    ("job", "rows"),
    [(jobs.stream_property_performance, 1), (jobs.stream_review_matching, 2)],
)
def test_single_review_batch_writes_only_changed_rows(
    spark, tmp_path, target, job, rows
):
    def get_data_files() -> set[str]:
        return {
            file
            for table in target.tables()
            for file in target.read(table).inputFiles()
        }

    source = write_tables(tmp_path / "source", **build_golden_tables())
    job(spark, source, target)
    maintenance.compact(target)
    existing_files = get_data_files()
    columns = "review_id booking_id property_id is_deleted created_at"
    append_source_file(
        source, "reviews", records(columns, (300, 101, 1, False, datetime(2024, 3, 5)))
    )
    job(spark, source, target)
    assert existing_files <= get_data_files()
    assert spark.read.parquet(*get_data_files() - existing_files).count() == rows


def test_duplicate_rows_are_pre_aggregated_before_stateful_deduplication(
    spark, tmp_path
):
    source = write_tables(tmp_path / "source")
    columns = "review_id property_id rating is_deleted"
    append_source_file(
        source, "reviews", records(columns, (300, 1, 4.0, False)) * 30_000
    )
    sources = Sources(spark, source)
    totals_df = performance.compute_running_totals(
        sources.stream("bookings"), sources.stream("reviews")
    )
    writer = (
        totals_df.writeStream.format("memory")
        .queryName("hot_totals")
        .outputMode("update")
    )
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    counts = (
        spark.table("hot_totals").select("review_count", "live_review_rows").collect()
    )
    assert counts == [(1, 30_000)]
    state_operators = (
        op for progress in query.recentProgress for op in progress.stateOperators
    )
    (dedupe_operator,) = (op for op in state_operators if op.operatorName == "dedupe")
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_file_with_old_mtime_is_not_skipped(spark, feed, target):
    append_source_batch(feed, 0, 2)
    jobs.stream_silver_bookings(spark, feed, target)
    append_source_batch(feed, 1, 2)
    for file in Path(feed, "bookings.parquet").iterdir():
        os.utime(file, (1_000_000_000, 1_000_000_000))
    result_df = jobs.stream_silver_bookings(spark, feed, target)
    assert_matches_sql(result_df, layers_sql.SILVER_BOOKINGS, feed)


def test_stream_reads_and_writes_catalog_tables(spark, golden, tmp_path):
    raw_target = Target(spark, tmp_path / "raw", schema="arriving")
    for table in ("bookings", "property_listings"):
        raw_target.write(table, Sources(spark, golden).read(table))
    jobs.stream_silver_bookings(
        spark, "catalog:arriving", Target(spark, tmp_path, schema="live")
    )
    assert spark.table(f"live.{silver.TABLE}").count() == 6


def test_running_stream_picks_up_new_files(spark, feed, target):
    sources = Sources(spark, feed)
    bookings_df = sources.stream("bookings", maxFilesPerTrigger=1)
    query = silver.start(
        bookings_df, sources.listings, target, every="100 milliseconds"
    )
    try:
        for batch_index in range(2):
            append_source_batch(feed, batch_index, 2)
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(target.read(silver.TABLE), layers_sql.SILVER_BOOKINGS, feed)
