"""Listing recommendations for each guest, using collaborative filtering on booking histories.

Guests are bucketed by MinHash, as in Das et al., "Google News Personalization" (2007): the more two
histories overlap, the more likely the guests are to share a bucket (the ``circle`` column). A
listing's score is the smoothed fraction of a bucket's members who booked it, maximized over the
guest's buckets. A global bucket of all guests provides fallback recommendations. There are no
pairwise comparisons of guests or listings, and the cost is linear in the number of bookings.

The joins here have a high fan-out, which adaptive query execution cannot predict. Their output
sizes are therefore computed up front and used to bound partition sizes, and large buckets and very
long histories are sharded to limit skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    struct,
    to_date,
    xxhash64,
    zeroifnull,
)

from stayflow.operators.joins import lookup_join
from stayflow.operators.ranking import descending_order, top_k_per_group
from stayflow.operators.running import sum_before, with_running_aggregates
from stayflow.sources.scratch import materialize, materialize_measured

# Smoothing pseudo-count added to each bucket's size, so tiny buckets do not get inflated scores.
_PRIOR_MEMBERS = 3
_VOTES_PER_BAND = 20_000
_ROWS_PER_TASK = 1_000_000
_PAGE_SIZE = 16
_USER_ITEM_KEYS = ("user_id", "property_id")


def booking_history(
    bookings: DataFrame, listings: DataFrame, before: date
) -> DataFrame:
    """Return distinct (guest, known listing) pairs from valid ``bookings`` made before a date."""
    past_bookings = bookings.filter(
        (to_date("created_at") < lit(before)) & col("user_id").isNotNull()
    )
    return (
        lookup_join(past_bookings, listings, ["property_id"], "semi")
        .select(*_USER_ITEM_KEYS)
        .distinct()
    )


def recommend(history: DataFrame, n: int = 10, hashes: int = 8) -> DataFrame:
    """Return the top ``n`` listings for each guest, excluding those they have already booked."""
    history, history_metrics = materialize_measured(history, pairs=count("*"))
    members, member_metrics = materialize_measured(
        assign_minhash_buckets(
            _repartition_by_size(history, history_metrics["pairs"], *_USER_ITEM_KEYS),
            hashes,
        ),
        seats=count("*"),
        votes=zeroifnull(F.sum("booked")),
        guests=count_if(isnull("circle")),
    )
    # Reading the top n + booked listings leaves at least n after excluding the guest's bookings.
    members = members.withColumn("depth", col("booked") + n)
    sizes = materialize(
        members.groupBy("circle").agg(
            count("*").alias("members"),
            F.max("depth").alias("deepest"),
            _shard_count(F.sum("booked")),
        )
    )
    sharded_members = _with_shard(members, sizes, "circle", by="user_id")
    ranked_listings = materialize(
        _rank_bucket_listings(history, sharded_members, sizes, member_metrics["votes"])
    )

    row_count = (
        history_metrics["pairs"] + member_metrics["votes"] + n * member_metrics["seats"]
    )
    candidates = _generate_candidates(
        sharded_members, ranked_listings, row_count
    ).unionByName(history, allowMissingColumns=True)
    guests = members.filter(isnull("circle")).select(
        "user_id", _shard_count(col("booked"))
    )
    candidates = _with_shard(candidates, guests, "user_id", by="property_id")
    unbooked = (
        _repartition_by_size(candidates, row_count, "user_id", "shard")
        .groupBy(*_USER_ITEM_KEYS, "shard")
        .agg(
            F.max("score").alias("score"), bool_or(col("score").isNull()).alias("known")
        )
        .filter(~col("known"))
    )
    order = descending_order("score", "property_id")
    top_per_shard = top_k_per_group(
        unbooked, ["user_id", "shard"], order, n, "shard_rank"
    )
    top_per_shard = _repartition_by_size(
        top_per_shard, n * member_metrics["guests"], "user_id"
    )
    recommendations = top_k_per_group(
        top_per_shard, ["user_id"], order, n, "recommendation_rank"
    )
    return recommendations.select(
        "user_id", "recommendation_rank", "property_id", "score"
    )


def assign_minhash_buckets(history: DataFrame, hashes: int) -> DataFrame:
    """Assign guests to buckets keyed by their minimum-hash listings; null is the global bucket."""
    bucket_ids = (
        min_by("property_id", xxhash64("property_id", lit(i))) for i in range(hashes)
    )
    guests = history.groupBy("user_id").agg(
        count("*").alias("booked"),
        array_distinct(array(*bucket_ids, lit(None))).alias("in"),
    )
    return guests.select("user_id", "booked", explode("in").alias("circle"))


def _rank_bucket_listings(
    history: DataFrame, seats: DataFrame, sizes: DataFrame, vote_count: int
) -> DataFrame:
    """Score and rank each bucket's listings (zero-based), up to its members' maximum depth."""
    member_bookings = _repartition_by_size(
        history.join(seats, "user_id"), vote_count, "circle", "shard"
    )
    votes = materialize(member_bookings.groupBy("circle", "property_id").count())
    # Most listings tie at low vote counts. A hash breaks ties and, in large buckets, bands them.
    tiebreaker = xxhash64("property_id") / 2.0**64 + 0.5
    order = (-col("count"), tiebreaker, "property_id")
    skewed_ranked = with_running_aggregates(
        lookup_join(votes, _filter_skewed_groups(sizes), ["circle"], "inner"),
        ["circle"],
        order=struct(*order),
        band=struct(-col("count"), floor(tiebreaker * col("bands"))),
        position=sum_before(lit(1)),
    )
    unskewed_votes = lookup_join(
        lookup_join(votes, _filter_skewed_groups(sizes), ["circle"], "anti"),
        sizes,
        ["circle"],
    )
    unskewed_ranked = _repartition_by_size(
        unskewed_votes, vote_count, "circle"
    ).withColumn(
        "position", row_number().over(Window.partitionBy("circle").orderBy(*order)) - 1
    )
    score = col("count") / (col("members") + _PRIOR_MEMBERS)
    return (
        skewed_ranked.unionByName(unskewed_ranked)
        .filter(col("position") < col("deepest"))
        .select("circle", "position", "property_id", score.alias("score"))
    )


def _generate_candidates(
    seats: DataFrame, ranked_listings: DataFrame, row_count: int
) -> DataFrame:
    """Pair each guest with the top ``depth`` listings from each of their buckets."""
    page_requests = seats.withColumn(
        "page", explode(sequence(lit(0), _page(col("depth") - 1)))
    )
    pages = ranked_listings.withColumn("page", _page(col("position")))
    # Replicate to each additional shard of a bucket only the pages that its members need.
    replica_keys = (
        page_requests.filter(col("shard") > 0)
        .select("circle", "page", "shard")
        .distinct()
    )
    replicas = lookup_join(replica_keys, pages, ["circle", "page"], "inner")
    pages = pages.withColumn("shard", lit(0)).unionByName(replicas)
    # Wrap the key in a struct so that the global (null) bucket matches in the join.
    bucket_key = struct("circle").alias("circle")
    join_keys = ["circle", "page", "shard"]
    guest_pages = page_requests.select(bucket_key, "page", "shard", "user_id", "depth")
    page_entries = pages.select(
        bucket_key, "page", "shard", "position", "property_id", "score"
    )
    return (
        _repartition_by_size(guest_pages, row_count, *join_keys)
        .join(
            _repartition_by_size(page_entries, row_count, *join_keys).hint(
                "shuffle_hash"
            ),
            join_keys,
        )
        .filter(col("position") < col("depth"))
        .select(*_USER_ITEM_KEYS, "score")
    )


def _page(position: Column) -> Column:
    return floor(position / _PAGE_SIZE)


def _shard_count(votes: Column) -> Column:
    return ceil(votes / _VOTES_PER_BAND).alias("bands")


def _filter_skewed_groups(groups: DataFrame) -> DataFrame:
    """Return groups with multiple bands. Groups this large are few enough to broadcast."""
    return broadcast(groups.filter(col("bands") > 1))


def _with_shard(rows: DataFrame, groups: DataFrame, key: str, by: str) -> DataFrame:
    """Add a ``shard`` salt that splits each ``key`` into ``bands`` parts by hashing ``by``."""
    with_bands = lookup_join(
        rows, _filter_skewed_groups(groups.select(key, "bands")), [key]
    )
    return with_bands.withColumn("shard", zeroifnull(pmod(xxhash64(by), "bands"))).drop(
        "bands"
    )


def _repartition_by_size(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sizing the partition count for a stage of ``row_count`` rows."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, row_count // _ROWS_PER_TASK + 1), *keys)
