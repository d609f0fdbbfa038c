"""Exact deduplication with a two-pass Bloom filter, using only built-in DataFrame functions.

The first pass adds each text's hash to a blocked counting Bloom filter and builds a bitmap of the
counters that reached two. The second pass broadcasts and probes that bitmap. Rows that miss are
guaranteed unique and are never shuffled; only the remaining candidates are grouped by SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    expr,
    lit,
    max_by,
    pmod,
    sha2,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
    zeroifnull,
)

from stayflow.llm.frames import aggregate_salted_groups, to_keyed_documents, with_salt
from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import materialize

# Maximum broadcast size in 64-bit words. Saturation adds shuffle but never affects correctness.
FILTER_WORDS = 1 << 22

# A block is a long with fifteen 4-bit counters in three lanes; a hash increments one per lane.
_LANES, _LANE_COUNTERS, _COUNTER_BITS = 3, 5, 4
_COUNTER_LIMIT = 2**_COUNTER_BITS - 1


def mark_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among identical texts the largest id is kept, with null ids ranked lowest. Null and empty texts
    are treated as equal. Duplicate rows each count towards ``group_size`` and get the same ``kept``.
    """
    digests = to_keyed_documents(docs, id_col, text_col).select(
        "id", sha2("text", 256).alias("digest")
    )
    unique, candidates = split_duplicate_candidates(
        materialize(digests), xxhash64("digest"), filter_words
    )
    candidates = with_salt(candidates)
    group_stats = aggregate_salted_groups(
        candidates, ["digest"], keep_id=(F.max, col("id")), group_size=(F.sum, lit(1))
    )
    marked_unique = unique.withColumns(
        {"keep_id": col("id"), "group_size": lit(1).cast("long")}
    )
    marked_candidates = lookup_join(candidates, group_stats, ["digest", "salt"]).drop(
        "salt"
    )
    return marked_unique.unionByName(marked_candidates).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        col("id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    filter_words: int = FILTER_WORDS,
) -> DataFrame:
    """Deduplicate by text, keeping exactly one full row with the largest id, even on ties."""
    keyed_docs = to_keyed_documents(docs, id_col, text_col)
    unique, candidates = split_duplicate_candidates(
        keyed_docs, col("variant"), filter_words
    )
    sort_key = struct("id", xxhash64(col("row").cast("string")))
    deduplicated = candidates.groupBy(sha2("text", 256)).agg(
        max_by("row", sort_key).alias("row")
    )
    return unique.select("row").union(deduplicated.select("row")).select("row.*")


def split_duplicate_candidates(
    df: DataFrame, hash_col: Column, filter_words: int = FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with a guaranteed unique 64-bit hash and possible duplicates."""
    block = pmod(hash_col, lit(max(df.count(), 1)))
    probes = df.withColumns({"_block": block, "_counters": _counters(hash_col)})
    duplicate_bitmap = materialize(_build_duplicate_bitmap(probes, filter_words))
    probed = probes.withColumn("_word", _word(filter_words)).join(
        broadcast(duplicate_bitmap), "_word", "left"
    )
    probe_mask = _interleave_block_bits(col("_counters"))
    is_candidate = zeroifnull("_bits").bitwiseAND(probe_mask) == probe_mask
    return probed.filter(~is_candidate).select(*df.columns), probed.filter(
        is_candidate
    ).select(*df.columns)


def _build_duplicate_bitmap(probes: DataFrame, filter_words: int) -> DataFrame:
    """Build a bitmap of the counters greater than one, in at most ``filter_words`` rows."""
    blocks = probes.groupBy("_block").agg(
        count("*").alias("hashes"),
        try_sum("_counters").alias("counts"),
        bit_or("_counters").alias("raised"),
    )
    twos, fours, eights = (shiftright("counts", bit) for bit in range(1, _COUNTER_BITS))
    above_one = twos.bitwiseOR(fours).bitwiseOR(eights).bitwiseAND(col("raised"))
    # Counters may overflow in a block with too many hashes, so flag every one that was incremented.
    duplicate_bits = when(col("hashes") <= _COUNTER_LIMIT, above_one).otherwise(
        col("raised")
    )
    return (
        blocks.filter(bit_count(duplicate_bits) >= _LANES)
        .groupBy(_word(filter_words).alias("_word"))
        .agg(bit_or(_interleave_block_bits(duplicate_bits)).alias("_bits"))
    )


def _counters(hash_col: Column) -> Column:
    """Return a long with a 1 in each counter that the hash increments."""
    counter_indices = (
        lane * _LANE_COUNTERS + pmod(F.hash(hash_col, lit(lane)), lit(_LANE_COUNTERS))
        for lane in range(_LANES)
    )
    return sum(
        _shift_left(lit(1).cast("long"), idx * _COUNTER_BITS) for idx in counter_indices
    )


def _word(filter_words: int) -> Column:
    return expr(f"_block DIV {_COUNTER_BITS}") % filter_words


def _interleave_block_bits(bits: Column) -> Column:
    """Shift a block's bits so four blocks interleave in one word, each using every fourth bit."""
    return _shift_left(bits, col("_block") % _COUNTER_BITS)


def _shift_left(bits: Column, num_bits: Column) -> Column:
    return call_function("shiftleft", bits, num_bits.cast("int"))
