"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import contextlib
import io
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from stayflow import Sources
from stayflow.changes import jobs as changes
from stayflow.changes.history import listing_history
from stayflow.changes.notifications import upsert_listings
from stayflow.layers import views
from stayflow.layers.prediction import gold_price_prediction
from stayflow.operators.differences import diff_records
from stayflow.operators.joins import lookup_join
from stayflow.pricing import jobs as pricing
from stayflow.quality import jobs as quality
from stayflow.quality.audits import profile_columns
from stayflow.reports import jobs as reports
from stayflow.sources.scratch import materialize_measured
from stayflow.stays import jobs as stays
from tests.compare import settings

# Make small tables behave like ones that are too large to broadcast.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def capture_explain_output(df, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_final_plan(df) -> str:
    df.collect()
    return capture_explain_output(df).partition("== Initial Plan ==")[0]


def get_shuffle_file_sizes(spark) -> dict[Path, int]:
    """Return the size in bytes of each shuffle data file in the session's local directories."""
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirs():
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data"):
            with contextlib.suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


@pytest.mark.parametrize(
    "job",
    [
        reports.top_properties_by_revenue,
        reports.recommendation_distribution,
        reports.property_performance_exact,
        reports.host_portfolios,
        pricing.segment_benchmarks,
        pricing.pricing_rule_scenarios,
        pricing.nearby_comparables,
        quality.review_verification,
        changes.booking_price_as_of,
        stays.overlapping_stays,
        stays.booking_pace,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_unscalable_operators(spark, golden, job):
    with settings(spark, NO_BROADCAST_CONF):
        plan = capture_explain_output(job(spark, golden))
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Expand|Python|percentile", plan
    )


def test_update_ids_are_deduplicated_before_anti_join(spark, messy):
    sources = Sources(spark, messy)
    distinct_before_shuffle = (
        r"Exchange .*\n.*HashAggregate\(keys=\[\w+#\w+\], functions=\[\]"
    )
    tables = sources.listings, sources.read("listing_updates")
    with settings(spark, NO_BROADCAST_CONF):
        merged_df = changes.booking_upsert(spark, messy)
        for df in (upsert_listings(*tables), listing_history(*tables), merged_df):
            assert re.search(
                distinct_before_shuffle,
                capture_explain_output(df).partition("LeftAnti")[2],
            )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    plan = capture_explain_output(
        reports.kpi_average_rating(spark, sample), "formatted"
    )
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "destination_id:bigint",
        "property_id:bigint,destination_id:bigint",
        "property_id:bigint,rating:double,is_deleted:boolean",
    ]
    assert "Not(EqualTo(is_deleted,true))" in plan


def test_pricing_scans_bookings_and_reviews_once_without_window(spark, sample):
    plan = get_final_plan(
        views.build_price_recommendations(Sources(spark, sample)).select(
            "pricing_recommendation"
        )
    )
    assert len(re.findall(r"FileScan parquet \[[^\]]*(check_in|is_deleted)", plan)) == 2
    assert "Window" not in plan


def test_price_prediction_does_not_shuffle_listings_by_segment(spark, golden):
    sources = Sources(spark, golden)
    plan = capture_explain_output(
        gold_price_prediction(
            views.build_property_performance(sources),
            views.build_listings_with_destination(sources),
        )
    )
    assert not re.search("Exchange hashpartitioning.*property_type", plan)


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    assert "TakeOrderedAndProject" in capture_explain_output(
        reports.top_properties_by_revenue(spark, sample)
    )
    per_group_plan = capture_explain_output(
        reports.top_properties_per_destination(spark, sample)
    )
    assert re.search("WindowGroupLimit .* Partial", per_group_plan)


def test_lookup_join_splits_skewed_partition(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 1000).alias("key")
    skewed_df = spark.range(0, 90_000, 1, 8).select(key, xxhash64("id").alias("value"))
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        plan = get_final_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )
    assert "skew=true" in plan


def test_diff_records_does_not_shuffle_values_of_unchanged_records(spark):
    row_count, column_count = 20_000, 20
    value_cols = (
        xxhash64("id", lit(i)).alias(f"value_{i}") for i in range(column_count)
    )
    old_df = spark.range(row_count).select("id", *value_cols)
    new_df = old_df.withColumn("value_3", when(col("id") % 100 != 0, col("value_3")))
    existing_files = get_shuffle_file_sizes(spark)
    with settings(spark, NO_BROADCAST_CONF):
        diff_df = diff_records(old_df, new_df, "id")
        actual = sorted(diff_df.collect())
    shuffle_bytes = sum(
        size
        for file, size in get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )
    assert actual == [
        (key, "changed", 1, 1, "value_3") for key in range(0, row_count, 100)
    ]
    value_bytes = 2 * row_count * column_count * 8
    assert 0 < shuffle_bytes < value_bytes / 4


def test_diff_records_hashes_rows_before_union(spark, monkeypatch):
    plans = []

    def materialize_spy(df, **metrics):
        plans.append(capture_explain_output(df))
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(
        "stayflow.operators.differences.materialize_measured", materialize_spy
    )
    long_text = "x" * 100
    schema = "id long, note string"
    old_df = spark.createDataFrame(
        [(1, long_text), (2, None), (2, None), (None, long_text + "a")], schema
    )
    new_df = spark.createDataFrame(
        [(1, long_text), (2, None), (2, ""), (None, long_text + "b")], schema
    )
    actual = set(diff_records(old_df, new_df, "id").collect())
    assert actual == {(2, "changed", 2, 2, "note"), (None, "changed", 1, 1, "note")}
    above_union, _, below_union = plans[0].partition("Union")
    assert "xxhash64" in below_union and "xxhash64" not in above_union
    assert "sha2" not in plans[0]


def test_diff_records_avoids_sort_merge_join_between_passes(spark):
    old_df = spark.range(100).select("id", lit(0).alias("value"))
    new_df = spark.range(1, 101).select(
        "id", (col("id") == 50).cast("int").alias("value")
    )
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(diff_records(old_df, new_df, "id"))
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_profile_columns_aggregates_narrow_rows_in_single_scan(spark):
    numeric_cols = ((col("id") + i).alias(f"number_{i}") for i in range(10))
    string_cols = (F.hex(col("id") + i).alias(f"text_{i}") for i in range(10))
    plan = capture_explain_output(
        profile_columns(spark.range(100).select(*numeric_cols, *string_cols))
    )
    keys, functions = re.findall(
        r"HashAggregate\(keys=\[(.*?)\], functions=\[(.*?)\]", plan
    )[-1]
    assert len(keys.split(", ")) == 3 and functions == "partial_count(1)"
    assert plan.count("Range (") == 1
