"""Record- and column-level diff between two versions of a table.

The first pass compares row fingerprints to find the keys that differ, without shuffling column
values. The second pass compares only the changed keys column by column, using a Bloom filter to
prune other rows before the shuffle. Rows of a non-skewed key are collected in one task. Skewed
keys are also grouped by column value, which distributes them across tasks.

Added and removed records come directly from the first pass, and non-skewed changed records from
the second, so no join between the passes is needed for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exists,
    grouping,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import materialize, materialize_measured

_DIGEST_LENGTH = 64
_MAX_SMALL_GROUP_ROWS = 100
_MOST_FILTER_WORDS = 2**20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5


def diff_records(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key`` whose rows differ, compared as multisets with null-safe equality.

    The result has ``record_id``, ``change_kind`` (added, removed or changed), ``old_rows``,
    ``new_rows`` and ``changed_columns``. The last is a comma-separated list of the columns whose
    value sets differ, and is null unless the record changed. It is empty if rows were only
    duplicated or their values recombined. A column missing from one side is treated as null there.

    A record is unchanged if both sides have the same row count and sum of 96-bit fingerprints.
    """
    combined = old.withColumn("_new", lit(False)).unionByName(
        new.withColumn("_new", lit(True)), allowMissingColumns=True
    )
    columns = [name for name in combined.columns if name not in (key, "_new")]
    fields = [combined.schema[name] for name in (key, *columns)]

    # Project the fingerprint separately so it runs at the scan and prunes values before the union.
    hashed = combined.select(key, "_new", _fingerprint(fields).alias("_fingerprint"))
    fingerprint = col("_fingerprint")
    fingerprint_delta = F.sum(when(col("_new"), fingerprint).otherwise(-fingerprint))
    old_rows = col("_old_rows")
    new_rows = col("_new_rows")
    change_kind = (
        when(old_rows == 0, "added")
        .when(new_rows == 0, "removed")
        .when((old_rows != new_rows) | (col("_balance") != 0), "changed")
    )
    has_diff = isnotnull("_kind")
    is_changed = col("_kind") == "changed"
    is_skewed = old_rows + new_rows > _MAX_SMALL_GROUP_ROWS
    key_summary, metrics = materialize_measured(
        hashed.groupBy(key)
        .agg(*_rows_per_side(), fingerprint_delta.alias("_balance"))
        .select(key, change_kind.alias("_kind"), old_rows, new_rows)
        .filter(has_diff | is_skewed),
        changed=count_if(is_changed),
        crowded=count_if(is_skewed),
    )

    candidates = _apply_bloom_filter(
        combined, key_summary.filter(is_changed), key, metrics["changed"]
    )
    string_cols = (
        name for name, dtype in combined.dtypes if dtype == "string" and name != key
    )
    candidates = candidates.withColumns(
        {name: _hash_long_text(col(name)) for name in string_cols}
    )
    if metrics["crowded"]:
        # Include unchanged skewed keys, since they may be Bloom filter false positives.
        skewed_keys = materialize(key_summary.filter(is_skewed))
        unskewed_rows = lookup_join(candidates, skewed_keys, [key], "anti")
        skewed_rows = lookup_join(
            candidates, skewed_keys.filter(is_changed), [key], "semi"
        )
        skewed_diffs = lookup_join(
            skewed_keys.filter(is_changed),
            _compare_groups(skewed_rows, key, columns),
            [key],
        )
        diffs = _compare_lists(unskewed_rows, key, columns).unionByName(skewed_diffs)
    else:
        diffs = _compare_lists(candidates, key, columns)
    return diffs.unionByName(
        key_summary.filter(~is_changed), allowMissingColumns=True
    ).select(
        col(key).alias("record_id"),
        col("_kind").alias("change_kind"),
        old_rows.alias("old_rows"),
        new_rows.alias("new_rows"),
        col("_one_sided").alias("changed_columns"),
    )


def _fingerprint(fields: Sequence[StructField]) -> Column:
    """Combine two row hashes into a 96-bit fingerprint, as a decimal to avoid overflow in sums."""
    # Spark's hash functions skip nulls, including nested ones, so hash the null positions too.
    hash_inputs = []
    for field in fields:
        value = col(field.name)
        hash_inputs += [value.isNull(), value]
        if isinstance(field.dataType, ArrayType | StructType):
            hash_inputs.append(value.cast("string"))
    high, low = (xxhash64(lit(seed), *hash_inputs) for seed in range(2))
    return high.cast("decimal(19,0)") * 2**32 + shiftrightunsigned(low, 32)


def _apply_bloom_filter(
    df: DataFrame, target_keys: DataFrame, key: str, key_count: int
) -> DataFrame:
    """Keep rows whose key is in ``target_keys``, plus false positives, without shuffling ``df``.

    The filter size is capped, so the false positive rate rises beyond a few million keys.
    """
    word_count = min(key_count // _KEYS_PER_WORD + 1, _MOST_FILTER_WORDS)
    word_index = pmod(xxhash64(key), lit(word_count))
    bit_positions = (pmod(F.hash(key, lit(i)), lit(64)) for i in range(_BITS_PER_KEY))
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions
    )
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bit_masks)
    bloom_filter = target_keys.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseOR(key_mask) == col("_bits")
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def _compare_lists(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Diff non-skewed keys, returning each changed key and the columns whose value sets differ."""
    row = struct(*columns)
    collected = (
        df.repartition(key)
        .groupBy(key)
        .agg(
            collect_list(when(~col("_new"), row)).alias("_before"),
            collect_list(when(col("_new"), row)).alias("_after"),
        )
    )

    def value_sets_differ(name: str) -> Column:
        before = col("_before")[name]
        after = col("_after")[name]
        return (before != after) & (
            _has_unmatched_value(before, after) | _has_unmatched_value(after, before)
        )

    changed_cols = (when(value_sets_differ(name), name) for name in columns)
    old_rows = size("_before").cast("long")
    new_rows = size("_after").cast("long")
    # Exclude Bloom filter false positives: added, removed and unchanged keys.
    is_changed = (
        (old_rows > 0)
        & (new_rows > 0)
        & (sort_array("_before") != sort_array("_after"))
    )
    return collected.filter(is_changed).select(
        key,
        old_rows.alias("_old_rows"),
        new_rows.alias("_new_rows"),
        lit("changed").alias("_kind"),
        concat_ws(",", *changed_cols).alias("_one_sided"),
    )


def _has_unmatched_value(values: Column, other_values: Column) -> Column:
    return exists(
        values,
        lambda value: ~exists(other_values, lambda other: value.eqNullSafe(other)),
    )


def _compare_groups(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Find changed columns like ``_compare_lists``, but skew-safe; shuffles one row per value."""
    grouping_sets = [[key], *([key, name] for name in columns)]
    grouped_by = (when(grouping(name) == 0, name) for name in columns)
    value_counts = df.groupingSets(grouping_sets, key, *columns).agg(
        coalesce(*grouped_by, lit(key)).alias("_column"), *_rows_per_side()
    )
    column = col("_column")
    is_unmatched = least("_old_rows", "_new_rows") == 0
    changed_cols = (
        when(bool_or((column == name) & is_unmatched), name) for name in columns
    )
    return value_counts.groupBy(key).agg(
        concat_ws(",", *changed_cols).alias("_one_sided")
    )


def _rows_per_side() -> tuple[Column, Column]:
    return count_if(~col("_new")).alias("_old_rows"), count_if("_new").alias(
        "_new_rows"
    )


def _hash_long_text(text: Column) -> Column:
    """Hash long strings (SHA-256) to cut shuffle size; the rest are too short to match a digest."""
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
