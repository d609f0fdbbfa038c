"""Tests for merges, incremental refreshes and backfills with batching, replays and failures."""

import random
from datetime import date, datetime

import pytest

from stayflow import Sources, Target, maintenance
from stayflow.changes import incremental, jobs, sql
from stayflow.changes.backfill import MONTHLY_SILVER
from stayflow.changes.merge import (
    BOOKINGS,
    REVIEWS,
    merge_updates,
    initialize_from_snapshot,
)
from stayflow.changes.patched import PatchedTable
from stayflow.layers.sql import SILVER_BOOKINGS
from stayflow.sources import schemas
from tests.compare import assert_matches_sql, collect_rows
from tests.datasets import (
    append_source_file,
    generate_messy_tables,
    records,
    write_tables,
)
from tests.outages import FailingTarget


def write_update_batches(tmp_path, num_batches: int) -> list[str]:
    """Write source folders that share a messy snapshot and split the updates randomly."""
    tables = generate_messy_tables()
    for name in schemas.UPDATES:
        random.Random(1).shuffle(tables[name])
    return [
        write_tables(
            tmp_path / f"delivery-{index}",
            **{
                **tables,
                **{name: tables[name][index::num_batches] for name in schemas.UPDATES},
            },
        )
        for index in range(num_batches)
    ]


def files(target, table_name) -> set[str]:
    patched = PatchedTable(target, table_name)
    return set(
        (patched.read() if patched.exists() else target.read(table_name)).inputFiles()
    )


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (jobs.booking_upsert, BOOKINGS, sql.BOOKING_CHANGES),
        (jobs.review_upsert, REVIEWS, sql.ACTIVE_MERGED_REVIEWS),
    ],
    ids=["bookings", "reviews"],
)
def test_batched_upsert_is_idempotent(
    spark, messy, tmp_path, target, job, table, expected
):
    for source in write_update_batches(tmp_path, 3):
        job(spark, source, target)
    files_before = files(target, table.name)
    assert_matches_sql(job(spark, messy, target), expected, messy)
    assert files(target, table.name) == files_before


def test_stale_update_does_not_restore_deleted_review(spark, tmp_path, target):
    def make_review(day, is_deleted):
        timestamps = datetime(2025, 6, day), datetime(2025, 7, 9)
        return records(
            "review_id is_deleted updated_at received_at", (1, is_deleted, *timestamps)
        )

    source = write_tables(
        tmp_path, reviews=make_review(5, True), review_updates=make_review(4, False)
    )
    assert jobs.review_upsert(spark, source, target).count() == 0
    assert REVIEWS.stored_in(target).read().count() == 1
    append_source_file(source, "review_updates", make_review(6, False))
    assert jobs.review_upsert(spark, source, target).count() == 1


def test_merge_writes_only_changed_rows_and_recovers_from_write_failure(
    spark, tmp_path, target
):
    def make_bookings(ids, updated_at=None):
        rows = (
            (n, datetime(2024, n % 12 + 1, 1), updated_at, datetime(2025, 7, 9))
            for n in ids
        )
        return records("booking_id created_at updated_at received_at", *rows)

    monthly_updates = make_bookings(range(12), updated_at=datetime(2025, 7, 2))
    source = write_tables(
        tmp_path, bookings=make_bookings(range(60)), booking_updates=monthly_updates
    )
    sources = Sources(spark, source)
    table = BOOKINGS.stored_in(target)
    initialize_from_snapshot(target, BOOKINGS, sources.bookings)
    files_before = files(target, BOOKINGS.name)

    updates_df = sources.read("booking_updates")
    with pytest.raises(OSError):
        merge_updates(FailingTarget(target, table.changes), BOOKINGS, updates_df)
    assert files(target, BOOKINGS.name) == files_before

    merge_updates(target, BOOKINGS, updates_df)
    assert collect_rows(table.read().selectExpr("count(*)", "count(updated_at)")) == [
        (60, 12)
    ]
    assert (
        files(target, table.base) == files_before
        and target.read(table.changes).count() == 12
    )


def test_patches_apply_in_order_in_python_and_sql_and_survive_failed_compaction(
    spark, tmp_path
):
    target = Target(spark, tmp_path, schema="patched")
    table = PatchedTable(target, "letters")
    table.create(
        spark.sql("FROM VALUES ('a', 1), ('b', 2), ('c', 3) t(letter, id)"),
        "id",
        "",
        {},
    )
    for values_sql in (
        "('x', 1, false), (NULL, 2, true), (NULL, 3, true)",
        "('y', 1, false), ('z', 3, false)",
    ):
        table.patch(spark.sql(f"FROM VALUES {values_sql} t(letter, id, _removed)"))

    def assert_patches_applied():
        for df in (table.read(), spark.table("patched.letters")):
            assert sorted(collect_rows(df)) == [("y", 1), ("z", 3)]

    assert_patches_applied()
    with pytest.raises(OSError):
        maintenance.compact(FailingTarget(target, table.changes))
    assert_patches_applied()
    assert maintenance.compact(target) == ["letters"]
    assert_patches_applied()
    assert files(target, "letters") == files(target, table.base)
    assert maintenance.compact(target) == []
    assert len(maintenance.superseded_folders(target)) == 4


def test_batched_incremental_refresh_recovers_from_write_failure(
    spark, messy, tmp_path, target
):
    first_batch, second_batch = write_update_batches(tmp_path, 2)
    jobs.incremental_performance_refresh(spark, first_batch, target)
    failing_target = FailingTarget(target, REVIEWS.stored_in(target).changes)
    with pytest.raises(OSError):
        jobs.incremental_performance_refresh(spark, second_batch, failing_target)
    updated_df = jobs.incremental_performance_refresh(spark, second_batch, target)
    assert_matches_sql(updated_df, sql.CURRENT_PERFORMANCE, messy)

    jobs.incremental_performance_refresh(spark, messy, target)
    assert files(target, incremental.CURRENT_PERFORMANCE) == set(
        updated_df.inputFiles()
    )


def test_incremental_refresh_recomputes_only_affected_listings(spark, tmp_path, target):
    def make_booking(property_id, updated_at):
        row = (
            1,
            property_id,
            date(2025, 8, 1),
            date(2025, 8, 2),
            updated_at,
            datetime(2025, 7, 9),
        )
        return records(
            "booking_id property_id check_in check_out updated_at received_at", row
        )

    source = write_tables(
        tmp_path,
        destinations=records("destination_id", (1,)),
        property_listings=records("property_id destination_id", (1, 1), (2, 1), (3, 1)),
        bookings=make_booking(1, None),
        booking_updates=make_booking(2, datetime(2025, 7, 2)),
    )
    table = incremental.get_performance_table(target)
    incremental.initialize(Sources(spark, source), target)
    stored_df = table.read()
    target.write(
        table.base, stored_df.withColumn("booking_count", stored_df.booking_count + 100)
    )

    updated_df = jobs.incremental_performance_refresh(spark, source, target)
    assert dict(collect_rows(updated_df.select("property_id", "booking_count"))) == {
        1: 0,
        2: 1,
        3: 100,
    }
    assert target.read(table.changes).count() == 2


def test_backfill_rewrites_only_partitions_with_new_rows_and_is_idempotent(
    spark, tmp_path, target
):
    tables = generate_messy_tables()
    late_rows = [
        row
        for row in tables["booking_updates"]
        if str(row["check_in"]).startswith("2024-07")
    ]
    late_rows.append(
        {**late_rows[0], "check_in": date(2024, 4, 2), "check_out": date(2024, 4, 2)}
    )
    source = write_tables(tmp_path / "source", **{**tables, "booking_updates": []})
    jobs.silver_bookings_month_backfill(spark, source, target)
    files_before = files(target, MONTHLY_SILVER)

    append_source_file(source, "booking_updates", late_rows)
    for _ in range(2):
        report_df = jobs.silver_bookings_month_backfill(spark, source, target)
        assert_matches_sql(report_df, sql.BACKFILLED_MONTHS, source)
    assert files_before - files(target, MONTHLY_SILVER) == {
        f for f in files_before if "2024-07-01" in f
    }

    full_source = write_tables(
        tmp_path / "grown", **{**tables, "bookings": tables["bookings"] + late_rows}
    )
    assert_matches_sql(target.read(MONTHLY_SILVER), SILVER_BOOKINGS, full_source)


def test_backfill_retains_earlier_batches_and_ignores_replays(
    spark, messy, tmp_path, target
):
    first_batch, second_batch = write_update_batches(tmp_path, 2)
    first_batch_copy, _ = write_update_batches(tmp_path / "again", 2)
    for source in (first_batch, second_batch, first_batch_copy):
        jobs.silver_bookings_month_backfill(spark, source, target)
    append_source_file(
        second_batch, "bookings", generate_messy_tables()["booking_updates"]
    )
    report_df = jobs.silver_bookings_month_backfill(spark, second_batch, target)
    assert_matches_sql(report_df, sql.BACKFILLED_MONTHS, messy)
    assert_matches_sql(target.read(MONTHLY_SILVER), SILVER_BOOKINGS, second_batch)


def test_backfill_preserves_duplicate_source_rows(spark, tmp_path, target):
    bookings = records(
        "booking_id property_id check_in check_out", (1, 1, date(2025, 8, 1), date.max)
    )
    source = write_tables(
        tmp_path, property_listings=[{"property_id": 1}], bookings=bookings
    )
    for expected in (3, 5):
        append_source_file(source, "booking_updates", bookings * 2)
        (month_stats,) = jobs.silver_bookings_month_backfill(
            spark, source, target
        ).collect()
        assert (month_stats.row_count, month_stats.added_rows) == (
            expected,
            expected - 1,
        )
