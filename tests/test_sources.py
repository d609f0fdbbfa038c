"""Tests for reading source tables and writing tables to a target."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, count, lit

from stayflow import Sources, Target
from stayflow.sources import schemas
from stayflow.sources.inputs import SourceError
from stayflow.sources.scratch import (
    release_materialized,
    materialize,
    materialize_measured,
    shared_folder,
)
from stayflow.sources.target import MissingTableError
from tests.compare import assert_same_rows, collect_rows, settings
from tests.datasets import append_source_file, write_tables


def test_read_drops_extra_columns_and_casts_double_to_decimal(spark, golden, tmp_path):
    listings_df = Sources(spark, golden).listings.filter("property_id = 1")
    modified_df = listings_df.withColumns({"base_price": lit(99.9), "floor": lit(3)})
    modified_df.select(sorted(modified_df.columns)).write.parquet(
        f"{tmp_path}/property_listings.parquet"
    )
    result_df = Sources(spark, tmp_path).listings
    assert result_df.dtypes == list(schemas.LISTINGS.items())
    assert result_df.first().base_price == Decimal("99.90")


def test_source_error_names_missing_column_or_table(spark, golden, tmp_path):
    Sources(spark, golden).bookings.drop("status").write.parquet(
        f"{tmp_path}/bookings.parquet"
    )
    with pytest.raises(SourceError, match="bookings lacks the columns status"):
        Sources(spark, tmp_path).read("bookings")
    with pytest.raises(SourceError, match="reviews does not exist"):
        Sources(spark, tmp_path).read("reviews")


def test_sources_can_be_catalog_tables(spark, golden, tmp_path):
    bookings_df = Sources(spark, golden).bookings
    Target(spark, tmp_path, schema="raw").write("bookings", bookings_df)
    catalog_sources = Sources(spark, "catalog:raw")
    assert_same_rows(collect_rows(catalog_sources.bookings), collect_rows(bookings_df))
    with pytest.raises(SourceError, match="raw.reviews"):
        catalog_sources.read("reviews")


def test_signature_changes_when_source_files_change(spark, tmp_path):
    source = write_tables(tmp_path)
    initial_signature = Sources(spark, source).signature("bookings")
    assert Sources(spark, source).signature("bookings") == initial_signature
    append_source_file(source, "bookings", [{"booking_id": 1}])
    assert Sources(spark, source).signature("bookings") != initial_signature


def test_overwrite_preserves_table_comment_and_properties(spark, tmp_path):
    target = Target(spark, tmp_path / "with space", schema="uat")
    target.write("numbers", spark.range(3), "It's a \\ test", {"grain": "id"})
    target.write("numbers", spark.range(5))

    metadata = Target(spark, tmp_path / "with space").describe("numbers")
    assert (metadata.comment, metadata.properties) == (
        "It's a \\ test",
        {"grain": "id"},
    )
    assert target.read("numbers").count() == spark.table("uat.numbers").count() == 5
    assert spark.catalog.getTable("uat.numbers").description == "It's a \\ test"
    assert dict(collect_rows(spark.sql("SHOW TBLPROPERTIES uat.numbers"))) == {
        "grain": "id"
    }
    assert len(target.superseded("numbers")) == 1

    target.write("numbers", spark.range(2).withColumn("square", col("id") ** 2))
    assert spark.table("uat.numbers").columns == ["id", "square"]


def test_failed_write_preserves_existing_rows(spark, target):
    target.write("numbers", spark.range(3))
    failing_df = spark.range(0, 100, 1, 4).select((100 / (col("id") - 99)).alias("id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        target.write("numbers", failing_df)
    assert sorted(collect_rows(target.read("numbers"))) == [(0,), (1,), (2,)]


def test_replace_partitions_leaves_other_partitions_unchanged(spark, target):
    def create_daily_df(*rows):
        return spark.createDataFrame(
            [(date(2025, 7, d), v) for d, v in rows], "day date, v int"
        )

    partition_col = col("day")
    target.write(
        "days", create_daily_df((1, 1), (2, 2), (3, 3)), partition=partition_col
    )
    original_files = target.read("days", ["2025-07-01"]).inputFiles()
    partitions = ["2025-07-02", "2025-07-03", "2025-07-04"]
    target.replace_partitions(
        "days", create_daily_df((2, 20), (4, 40)), partition_col, partitions
    )

    assert sorted(row.v for row in target.read("days").collect()) == [1, 20, 40]
    assert target.read("days", ["2025-07-01"]).inputFiles() == original_files
    with pytest.raises(ValueError, match="2025-07-01"):
        target.replace_partitions(
            "days", create_daily_df((1, 10)), partition_col, partitions
        )


def test_expires_only_superseded_folders_written_by_current_run(spark, target):
    Target(spark, target.root).write("numbers", spark.range(1))
    target.write("numbers", spark.range(2))
    previous_run_folders = target.superseded("numbers")
    target.write("numbers", spark.range(3))
    target.append("numbers", spark.range(4))
    target.expire_own_folders()
    assert target.superseded("numbers") == previous_run_folders != []
    assert target.read("numbers").count() == 7


def test_target_does_not_replace_view_it_does_not_own(spark, tmp_path):
    spark.sql("CREATE SCHEMA shared")
    spark.sql("CREATE VIEW shared.numbers AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="already in the catalog"):
        Target(spark, tmp_path, schema="shared").clear("numbers", spark.range(1).schema)


def test_last_record_returns_latest_log_entry(target):
    log = target.folder("log")
    assert log.last_record() is None
    for number in range(1, 20):
        log.append_record({"number": number})
        assert log.last_record() == {"number": number}


def test_read_raises_for_missing_table(target):
    with pytest.raises(MissingTableError, match="refresh it first"):
        target.read("gold_price_prediction")


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(urlparse(shared_folder(spark)).path in file for file in files)


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_first_attempt(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            1,
            0,
        ):
            raise OSError("outage made up for the test")

    flaky_df = spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint")
    result_df, metrics = materialize_measured(flaky_df, size=count("*"))
    assert result_df.count() == metrics["size"] == 100


def test_release_materialized_deletes_only_intermediate_tables(spark, golden):
    bookings_df = Sources(spark, golden).bookings
    materialized_df = materialize(bookings_df)
    materialized_file = Path(urlparse(materialized_df.inputFiles()[0]).path)
    release_materialized(bookings_df)
    assert materialized_file.exists() and bookings_df.count() == 10
    release_materialized(materialized_df)
    assert not materialized_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


@pytest.mark.parametrize("partitioned", [False, True])
def test_compression_defaults_to_zstd_unless_session_sets_codec(
    spark, target, partitioned
):
    def write_and_get_codecs() -> set[str]:
        target.write(
            "numbers", spark.range(9), partition=col("id") % 2 if partitioned else None
        )
        return {file.split(".")[-2] for file in target.read("numbers").inputFiles()}

    assert write_and_get_codecs() == {"zstd"}
    with settings(spark, {"spark.sql.parquet.compression.codec": "snappy"}):
        assert write_and_get_codecs() == {"snappy"}
