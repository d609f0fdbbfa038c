"""Tests for the ML models: row coverage, data leakage and accuracy.

All reviews and bookings that these tests build are synthetic.
"""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from stayflow import Sources
from stayflow.models import jobs, recommendations, sql
from stayflow.models.peer_groups import cluster_listings
from stayflow.models.recommendations import assign_minhash_buckets, recommend
from stayflow.quality.sql import REVIEW_VERDICTS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_rows,
)
from tests.datasets import generate_messy_tables, records, write_tables


@pytest.fixture(params=["messy", "empty"])
def odd_source(request) -> str:
    return request.getfixturevalue(request.param)


def measure(source: str, result, query: str) -> tuple:
    """Run a DuckDB query over the source tables and ``result``, and return its single row."""
    (row,) = connect_duckdb(source, result=result).sql(query).fetchall()
    return row


def write_modified_tables(tmp_path, table: str, get_overrides) -> str:
    """Write the messy tables, merging ``get_overrides(row)`` into each row of ``table``."""
    tables = generate_messy_tables()
    tables[table] = [row | get_overrides(row) for row in tables[table]]
    return write_tables(tmp_path, **tables)


def test_elasticity_matches_sql(spark, source):
    assert_matches_sql(
        jobs.demand_price_elasticity(spark, source), sql.PRICE_ELASTICITY, source
    )


def test_adjusted_ratings_match_closed_form_solution(spark, source):
    scores = connect_duckdb(source).sql(sql.GUEST_SCORES).df()
    listings, listing_idx = np.unique(scores.property_id, return_inverse=True)
    guests, guest_idx = np.unique(scores.user_id, return_inverse=True)
    size = len(listings) + len(guests)
    mean = scores.score.mean()
    normal_matrix = 5 * np.eye(size)
    rhs = np.zeros(size)
    for row in (listing_idx, guest_idx + len(listings)):
        np.add.at(rhs, row, scores.score - mean)
        for column in (listing_idx, guest_idx + len(listings)):
            np.add.at(normal_matrix, (row, column), 1)
    expected = scores.groupby("property_id").score.agg(["size", "mean"])
    expected["adjusted"] = mean + np.linalg.solve(normal_matrix, rhs)[: len(listings)]

    actual = sorted(collect_rows(jobs.bias_adjusted_ratings(spark, source)))
    np.testing.assert_allclose(
        np.reshape(actual, (-1, 4)), expected.reset_index(), 0, atol=1e-8
    )


def test_price_model_covers_edge_case_listings(spark, odd_source):
    result = jobs.learned_price_model(spark, odd_source)
    assert_matches_sql(result.drop("model_price"), sql.BASELINE_PRICES, odd_source)
    assert all(0 < row.model_price < math.inf for row in result.collect())


def test_price_model_does_not_leak_test_prices(spark, messy, tmp_path):
    source = write_modified_tables(
        tmp_path,
        "property_listings",
        lambda r: {} if r["property_id"] % 5 else {"base_price": 7},
    )
    original, modified = (
        collect_rows(
            jobs.learned_price_model(spark, path).select("property_id", "model_price")
        )
        for path in (messy, source)
    )
    assert dict(original) == pytest.approx(dict(modified), rel=1e-6)


def test_price_model_without_training_rows(spark, tmp_path):
    source = write_modified_tables(
        tmp_path,
        "property_listings",
        lambda r: {"base_price": 0} if r["property_id"] % 5 else {},
    )
    prices = jobs.learned_price_model(spark, source).select(
        "baseline_price", "model_price"
    )
    assert set(collect_rows(prices)) == {(None, None)}


def test_price_model_beats_segment_median_baseline(spark, sample):
    (error_ratio,) = measure(
        sample,
        jobs.learned_price_model(spark, sample),
        """SELECT median(abs(model_price / actual_price - 1))
                  / median(abs(baseline_price / actual_price - 1))
           FROM result WHERE data_role = 'test'""",
    )
    assert error_ratio <= 0.9


def test_clusters_are_compact_with_correct_centroid_distances(spark, sample):
    segments = connect_duckdb(sample, result=jobs.learned_segments(spark, sample)).sql(
        """SELECT ln(base_price), max_guests, bedrooms, bathrooms, segment_no, squared_distance
           FROM (FROM property_listings
                 WHERE base_price > 0 AND max_guests + bedrooms + bathrooms IS NOT NULL)
           FULL JOIN result USING (property_id)"""
    )
    table = np.array(segments.fetchall(), dtype=float)
    features = table[:, :4]
    labels = table[:, 4].astype(int)
    actual = table[:, 5]
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [scaled[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        actual, distances[np.arange(len(scaled)), labels], 1e-8, 1e-9
    )
    assert set(labels) == set(range(8)) and actual.mean() <= 1
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98


def test_clusters_do_not_depend_on_row_order(spark, odd_source):
    listings = Sources(spark, odd_source).listings
    shuffled = listings.repartition(5, "title")
    assert_same_rows(
        collect_rows(cluster_listings(listings)),
        collect_rows(cluster_listings(shuffled)),
    )


@pytest.mark.parametrize("prices", [(50, 50, 50), (50, 50, 80)])
def test_clustering_with_fewer_points_than_clusters(spark, tmp_path, prices):
    rows = ((property_id, price, 2, 1, 1) for property_id, price in enumerate(prices))
    listings = records("property_id base_price max_guests bedrooms bathrooms", *rows)
    source = write_tables(tmp_path, property_listings=listings)
    _, labels, distances = zip(
        *collect_rows(jobs.learned_segments(spark, source)), strict=True
    )
    assert len(set(labels)) == len(set(prices)) and distances == pytest.approx(
        (0, 0, 0)
    )


def test_cancellation_risk_covers_edge_case_bookings(spark, odd_source):
    result = jobs.cancellation_risk_model(spark, odd_source)
    assert_matches_sql(
        result.drop("cancel_probability"), sql.CANCELLATION_OUTCOMES, odd_source
    )
    assert all(0 <= row.cancel_probability <= 1 for row in result.collect())


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, sample):
    result = (
        jobs.cancellation_risk_model(spark, sample)
        .where("data_role = 'test'")
        .toPandas()
    )
    risk = result.cancel_probability.to_numpy()
    cancelled = result.was_cancelled.to_numpy(bool)
    assert (risk[cancelled][:, None] > risk[~cancelled]).mean() >= 0.67
    assert risk.mean() == pytest.approx(cancelled.mean(), abs=0.03)


def test_cancellation_risk_does_not_leak_test_labels_or_update_times(spark, tmp_path):
    tables = generate_messy_tables()
    bookings = list({row["booking_id"]: row for row in tables["bookings"]}.values())
    modified_bookings = [
        row
        | {"updated_at": None}
        | ({} if row["booking_id"] % 5 else {"status": "cancelled"})
        for row in bookings
    ]
    sources = (
        write_tables(tmp_path / name, **{**tables, "bookings": rows})
        for name, rows in (("plain", bookings), ("tampered", modified_bookings))
    )
    original, modified = (
        {
            row[0]: row[-1]
            for row in jobs.cancellation_risk_model(spark, source).collect()
        }
        for source in sources
    )
    assert original == pytest.approx(modified, abs=1e-4)


def test_cancellation_risk_distinguishes_rarest_of_many_property_types(spark, tmp_path):
    stays = [(type_id, n < 6) for type_id in range(24) for n in range(60)]
    stays += [(24, n < 36) for n in range(40)]
    dates = date(2025, 8, 1), date(2025, 8, 3)
    source = write_tables(
        tmp_path,
        property_listings=[
            {"property_id": n, "property_type": f"kind {n}"} for n in range(25)
        ],
        bookings=records(
            "booking_id property_id status check_in check_out",
            *(
                (booking_id, type_id, "cancelled" if cancelled else "completed", *dates)
                for booking_id, (type_id, cancelled) in enumerate(stays)
            ),
        ),
    )
    scored = jobs.cancellation_risk_model(spark, source).collect()
    risk_by_type = {stays[row.booking_id][0]: row.cancel_probability for row in scored}
    assert risk_by_type.pop(24) > 0.6 and max(risk_by_type.values()) < 0.15


def test_revenue_at_risk_includes_only_cancellable_bookings(spark, tmp_path):
    past = (date(2025, 6, 1), date(2025, 6, 3))
    upcoming = (date(2025, 7, 1), date(2025, 7, 3))
    bookings = records(
        "booking_id property_id status check_in check_out total_amount",
        (1, 1, "confirmed", *past, 100),
        (2, 1, "Completed", *upcoming, 200),
        (3, 1, "CANCELLED ", *upcoming, 400),
        (4, 1, "confirmed", *upcoming, 800),
    )
    source = write_tables(
        tmp_path, property_listings=[{"property_id": 1}], bookings=bookings
    )
    (month_row,) = jobs.revenue_at_risk(spark, source).collect()
    assert month_row[1:4] == (date(2025, 7, 1), 1, 800)


def test_revenue_at_risk_covers_open_bookings(spark, odd_source):
    result = jobs.revenue_at_risk(spark, odd_source).drop(
        "expected_cancellations", "expected_loss"
    )
    assert_matches_sql(result, sql.OPEN_BOOKINGS, odd_source)


def test_revenue_at_risk_reflects_historical_cancellation_rate(spark, tmp_path):
    statuses = ["cancelled"] * 25 + ["completed"] * 75 + ["confirmed"] * 10
    stay = (1, date(2025, 8, 1), date(2025, 8, 3), 200)
    bookings = records(
        "booking_id status property_id check_in check_out total_amount",
        *((booking_id, status, *stay) for booking_id, status in enumerate(statuses)),
    )
    source = write_tables(
        tmp_path, property_listings=[{"property_id": 1}], bookings=bookings
    )
    (month_row,) = jobs.revenue_at_risk(spark, source).collect()
    assert month_row[-2:] == pytest.approx((2.5, 500), rel=1e-3)


def test_forecast_covers_every_destination(spark, odd_source):
    result = jobs.destination_demand_forecast(spark, odd_source)
    assert_matches_sql(
        result.drop("forecast_arrivals"), sql.WEEKLY_ARRIVALS, odd_source
    )
    assert all(0 <= row.forecast_arrivals < math.inf for row in result.collect())


def test_forecast_does_not_leak_holdout_arrivals(spark, messy, tmp_path):
    def invalidate_holdout(row):
        return (
            {"check_out": None}
            if (row["check_in"] or date.min) >= date(2025, 4, 7)
            else {}
        )

    original, modified = (
        collect_rows(
            jobs.destination_demand_forecast(spark, path).drop("actual_arrivals")
        )
        for path in (
            messy,
            write_modified_tables(tmp_path, "bookings", invalidate_holdout),
        )
    )
    assert_same_rows(original, modified)


def test_forecast_learns_seasonality_present_only_in_older_years(spark, tmp_path):
    def get_arrival_count(destination: int, week: int) -> int:
        return 12 if destination == 1 and week < -78 and week % 52 < 12 else 4

    arrivals = [
        (destination, date(2025, 4, 7) + timedelta(weeks=week))
        for destination in (1, 2)
        for week in range(-156, 0)
        for _ in range(get_arrival_count(destination, week))
    ]
    source = write_tables(
        tmp_path,
        destinations=records("destination_id", (1,), (2,)),
        property_listings=records("property_id destination_id", (1, 1), (2, 2)),
        bookings=records(
            "booking_id property_id check_in check_out",
            *(
                (i, listing, day, day + timedelta(1))
                for i, (listing, day) in enumerate(arrivals)
            ),
        ),
    )
    grouped = jobs.destination_demand_forecast(spark, source).groupBy("destination_id")
    seasonal, flat = sorted(
        collect_rows(grouped.avg("baseline_arrivals", "forecast_arrivals"))
    )
    assert seasonal[1] == flat[1] == 4 and seasonal[2] > 1.2 * flat[2]


def test_forecast_beats_prior_year_mean_baseline(spark, large_sample):
    (error_ratio,) = measure(
        large_sample,
        jobs.destination_demand_forecast(spark, large_sample),
        """SELECT sum(abs(forecast_arrivals - actual_arrivals))
                  / sum(abs(baseline_arrivals - actual_arrivals)) FROM result""",
    )
    assert error_ratio <= 0.6


def test_recommendations_are_top_scoring_unseen_listings(spark):
    rng = random.Random(1)
    booked = {
        guest: set(rng.sample(range(60), rng.randint(1, 6))) for guest in range(80)
    }
    booked |= {100: set(range(45)), 101: set(range(57)), 102: set(range(60))}
    pairs = [
        (guest, listing) for guest, listings in booked.items() for listing in listings
    ]
    history = spark.createDataFrame(pairs, "user_id bigint, property_id bigint")

    guests_by_bucket = defaultdict(list)
    for row in assign_minhash_buckets(history, hashes=8).collect():
        guests_by_bucket[row.circle].append(row.user_id)
    scores = defaultdict(Counter)
    for guests in guests_by_bucket.values():
        votes = Counter(listing for guest in guests for listing in booked[guest])
        for guest in guests:
            unseen = votes.keys() - booked[guest]
            scores[guest] |= Counter(
                {item: votes[item] / (len(guests) + 3) for item in unseen}
            )

    actual = collect_rows(recommend(history, n=10, hashes=8))
    assert all(score == scores[guest][listing] for guest, _, listing, score in actual)
    assert len({(guest, listing) for guest, _, listing, _ in actual}) == len(actual)
    expected = [
        (guest, rank, score)
        for guest, candidates in scores.items()
        for rank, (_, score) in enumerate(candidates.most_common(10), 1)
    ]
    assert_same_rows(
        [(guest, rank, score) for guest, rank, _, score in actual], expected
    )


def test_recommendations_split_into_small_partitions_without_changing_results(
    spark, monkeypatch
):
    rng = random.Random(2)
    booked = {
        guest: {0, *rng.sample(range(300), rng.randint(1, 4))} for guest in range(1000)
    }
    booked[1000] = set(range(250))
    pairs = [
        (guest, listing) for guest, listings in booked.items() for listing in listings
    ]
    history = spark.createDataFrame(pairs, "user_id bigint, property_id bigint")
    expected = collect_rows(recommend(history))

    monkeypatch.setitem(vars(recommendations), "_VOTES_PER_BAND", 100)
    monkeypatch.setitem(vars(recommendations), "_ROWS_PER_TASK", 500)
    actual = collect_rows(recommend(history).withColumn("task", spark_partition_id()))
    assert len(actual) == 10 * len(booked)
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < 1000


def test_every_guest_with_history_gets_ten_recommendations(spark, odd_source):
    result = jobs.guest_recommendations(spark, odd_source).select(
        "user_id", "recommendation_rank"
    )
    expected = f"""SELECT DISTINCT user_id, unnest(range(1, 11))::INT AS recommendation_rank
                   FROM ({sql.GUEST_LISTING_PAIRS}) WHERE is_history"""
    assert_matches_sql(result, expected, odd_source)


def test_recommendations_do_not_leak_holdout_bookings(spark, messy, tmp_path):
    def reassign_holdout(row):
        is_holdout = (row["created_at"] or datetime.min) >= datetime(2025, 4, 1)
        return {"property_id": 77} if is_holdout else {}

    original, modified = (
        collect_rows(jobs.guest_recommendations(spark, path))
        for path in (
            messy,
            write_modified_tables(tmp_path, "bookings", reassign_holdout),
        )
    )
    assert_same_rows(original, modified)


def test_recommendations_beat_popularity_baseline(spark, sample):
    hits, baseline_hits = measure(
        sample,
        jobs.guest_recommendations(spark, sample),
        f"""WITH pairs AS ({sql.GUEST_LISTING_PAIRS}), history AS (FROM pairs WHERE is_history),
            held_out AS (FROM pairs WHERE NOT is_history),
            tested AS (SELECT DISTINCT user_id FROM history SEMI JOIN held_out USING (user_id)),
            popular AS (
                FROM (FROM tested, (SELECT property_id, count(*) AS guests FROM history GROUP BY 1))
                ANTI JOIN history USING (user_id, property_id)
                QUALIFY rank() OVER (PARTITION BY user_id ORDER BY guests DESC, property_id) <= 10)
            SELECT (SELECT count(DISTINCT user_id) FROM result NATURAL JOIN held_out),
                   (SELECT count(DISTINCT user_id) FROM popular NATURAL JOIN held_out)""",
    )
    assert hits >= 1.4 * baseline_hits > 0


def test_comment_ratings_cover_edge_case_text_and_ignore_case(spark, odd_source):
    result = jobs.comment_rating_model(spark, odd_source)
    assert_matches_sql(
        result.drop("predicted_rating"), sql.COMMENTED_REVIEWS, odd_source
    )
    (violation_count,) = measure(
        odd_source,
        result,
        f"""SELECT count(*) FROM (
                SELECT min(predicted_rating) AS low, max(predicted_rating) AS high
                FROM result JOIN ({sql.LATEST_REVIEWS}) USING (review_id) GROUP BY lower(comment))
            WHERE (low = high AND low BETWEEN 1 AND 5) IS NOT TRUE""",
    )
    assert violation_count == 0


def test_comment_ratings_do_not_truncate_long_comments(spark, tmp_path):
    labelled = [(i * 5 + 1, *(("superb", 5), ("filthy", 1))[i % 2]) for i in range(40)]
    filler = " ".join(f"word{i}" for i in range(3000))
    unlabelled = [(1001, f"{filler} superb", None), (1002, f"{filler} filthy", None)]
    rows = records("review_id comment rating", *labelled, *unlabelled)
    source = write_tables(
        tmp_path, reviews=[row | {"is_deleted": False} for row in rows]
    )
    predicted = {
        row[0]: row[-1]
        for row in collect_rows(jobs.comment_rating_model(spark, source))
    }
    assert predicted[1001] > predicted[1002]


def test_comment_ratings_do_not_leak_test_labels(spark, messy, tmp_path):
    source = write_modified_tables(
        tmp_path, "reviews", lambda row: {} if row["review_id"] % 5 else {"rating": 1}
    )
    original, modified = (
        {
            r[0]: r[-1]
            for r in jobs.comment_rating_model(spark, path).collect()
            if r[0] % 5
        }
        for path in (messy, source)
    )
    assert original == pytest.approx(modified, rel=1e-6)


def test_comment_ratings_beat_mean_baseline(spark, sample):
    (error_ratio,) = measure(
        sample,
        jobs.comment_rating_model(spark, sample),
        """SELECT sqrt(avg((predicted_rating - rating) ** 2)) / stddev_pop(rating)
           FROM result WHERE data_role = 'test'""",
    )
    assert error_ratio <= 0.65


def test_themes_identify_aspect_and_sentiment(spark, tmp_path):
    aspects = {
        "sleep": (("bed", "mattress"), ("comfortable", "soft"), ("lumpy", "saggy")),
        "people": (("host", "owner"), ("kind", "helpful"), ("rude", "absent")),
        "noise": (("street", "building"), ("quiet", "calm"), ("loud", "noisy")),
    }
    # Listing ID -> (positively reviewed aspect, negatively reviewed aspect).
    listing_aspects = {
        1: ("sleep", "people"),
        2: ("people", "noise"),
        3: ("noise", "sleep"),
    }
    rng, reviews = random.Random(2), []
    for review_id in range(600):
        listing, is_negative = rng.choice(list(listing_aspects)), rng.random() < 0.4
        subjects, *adjectives = aspects[listing_aspects[listing][is_negative]]
        comment = (
            f"The {rng.choice(subjects)} was {rng.choice(adjectives[is_negative])}."
        )
        reviews.append((review_id, listing, 2 if is_negative else 5, comment, False))
    source = write_tables(
        tmp_path,
        property_listings=records("property_id", (1,), (2,), (3,)),
        reviews=records("review_id property_id rating comment is_deleted", *reviews),
    )
    word_aspects = {
        word: name for name, groups in aspects.items() for word in sum(groups, ())
    }
    actual = [
        (
            row.property_id,
            row.theme_rank,
            {word_aspects[w] for w in row.theme.split(", ")},
            row[-1],
        )
        for row in sorted(jobs.review_topics(spark, source).collect())
    ]
    assert actual == [
        row
        for listing, (positive, negative) in listing_aspects.items()
        for row in (
            (listing, 1, {positive}, "praise"),
            (listing, 2, {negative}, "complaint"),
        )
    ]


def test_themes_cover_large_vocabulary_and_minority_language(spark, tmp_path):
    rng, reviews = random.Random(4), []
    for listing in range(30):
        for i in range(100):
            sentiment, rating = rng.choice((("good", 5), ("bad", 1)))
            listing_tokens = (
                f"t{listing}{word}" for word in (f"w{i % 50}", "hub", sentiment)
            )
            reviews.append((listing, rating, " ".join(listing_tokens)))
        reviews += [(listing, rating, "We also saw the town") for rating in (1, 5) * 60]
    reviews += [(30, 3, "Тихий двор"), (31, 3, "It was. ..."), (32, 3, "?!")]
    source = write_tables(
        tmp_path,
        property_listings=[{"property_id": listing} for listing in range(33)],
        reviews=records(
            "review_id property_id rating comment is_deleted",
            *((review_id, *review, False) for review_id, review in enumerate(reviews)),
        ),
    )
    themes = jobs.review_topics(spark, source).collect()
    top_themes = {row.property_id: row.theme for row in themes if row.theme_rank == 1}
    assert all(
        top_themes[listing].startswith(f"t{listing}hub") for listing in range(30)
    )
    assert [top_themes[listing] for listing in (30, 31, 32)] == [
        "двор, тихий",
        "other",
        "other",
    ]
    assert sum(row.mention_count for row in themes) == len(reviews)


def test_theme_metrics_are_valid_for_edge_case_text(spark, odd_source):
    for row in jobs.review_topics(spark, odd_source).collect():
        assert 1 <= row.theme_rank <= 3 and 0 < row.mention_share <= 1
        assert row.praise_count + row.complaint_count <= row.mention_count


def test_every_active_review_gets_a_suspicion_score(spark, odd_source):
    scored = jobs.suspicious_reviews(spark, odd_source).where(
        "suspicion_score BETWEEN 0 AND 1"
    )
    expected = f"SELECT review_id, property_id FROM ({REVIEW_VERDICTS})"
    assert_matches_sql(scored.select("review_id", "property_id"), expected, odd_source)


def test_injected_spam_campaigns_are_flagged_and_genuine_reviews_are_not(
    spark, sample, tmp_path
):
    sources = Sources(spark, sample)
    table_names = ("reviews", "bookings", "property_listings")
    tables = {name: sources.read(name).toArrow().to_pylist() for name in table_names}
    targets = [row for row in tables["property_listings"] if row["host_id"]][10:30]
    day = datetime(2024, 5, 5)
    campaigns = [
        *(
            (targets[0], 10 + n, "Best place ever, book now!", day + timedelta(n))
            for n in range(6)
        ),
        *((targets[1], 20 + n, f"Great stay number {n}", day) for n in range(9)),
        *((targets[2 + n], 30, "Five stars, trust me", day) for n in range(8)),
        (targets[15], targets[15]["host_id"], "Lovely", day),
    ]
    injected = records(
        "review_id property_id user_id comment created_at rating is_deleted",
        *(
            (n, row["property_id"], *rest, 5, False)
            for n, (row, *rest) in enumerate(campaigns)
        ),
    )
    source = write_tables(
        tmp_path, **{**tables, "reviews": tables["reviews"] + injected}
    )
    flagged = {
        row[0] for row in jobs.suspicious_reviews(spark, source).collect() if row[-2]
    }
    assert flagged >= set(range(len(injected)))
    assert len(flagged) - len(injected) <= 0.002 * len(tables["reviews"])


def test_author_mismatch_does_not_lower_suspicion_score(spark, tmp_path):
    stays = {"cancelled": date(2024, 5, 3), "confirmed": date(2024, 9, 3)}
    bookings = records(
        "booking_id status check_out check_in property_id user_id",
        *((i, *stay, date(2024, 5, 1), 1, 7) for i, stay in enumerate(stays.items())),
    )
    cases = [(booking, author) for booking in (0, 1) for author in (7, 8, None)]
    reviews = records(
        "review_id booking_id user_id property_id created_at is_deleted",
        *((i, *case, 1, datetime(2024, 6, 1), False) for i, case in enumerate(cases)),
    )
    source = write_tables(tmp_path, bookings=bookings, reviews=reviews)
    scored = {
        cases[row.review_id]: row
        for row in jobs.suspicious_reviews(spark, source).collect()
    }
    for (booking, _), row in scored.items():
        assert ("no_matching_stay", "written_before_checkout")[booking] in row.signals
        assert row.suspicion_score >= scored[booking, 7].suspicion_score > 0


def test_recall_and_false_positives_on_random_campaigns(
    spark, sample, tmp_path, record_property
):
    sources = Sources(spark, sample)
    rng = random.Random(5)
    table_names = ("reviews", "bookings", "property_listings")
    tables = {name: sources.read(name).toArrow().to_pylist() for name in table_names}
    listings = [row["property_id"] for row in tables["property_listings"]]
    comments = [row["comment"] for row in tables["reviews"]]
    spam = []
    for campaign in range(60):
        # A campaign's reviews share a listing or an author, plus their text or a short time window.
        same_listing = campaign % 2
        same_text = campaign // 2 % 2
        listing = rng.choice(listings)
        text = f"{rng.choice(comments)} Offer {campaign}"
        started_at = datetime(2023, 6, 1) + timedelta(rng.randrange(700))
        duration_days = 60 if same_text else rng.randint(1, 3)
        for _ in range(rng.randint(4, 25)):
            ids = (
                (listing, -len(spam) - 100)
                if same_listing
                else (rng.choice(listings), -campaign)
            )
            created_at = started_at + timedelta(rng.randrange(duration_days))
            comment = text if same_text else rng.choice(comments)
            spam.append((len(spam), *ids, comment, created_at, 5, False))
    injected = records(
        "review_id property_id user_id comment created_at rating is_deleted", *spam
    )
    source = write_tables(
        tmp_path, **{**tables, "reviews": tables["reviews"] + injected}
    )
    scored = jobs.suspicious_reviews(spark, source).toPandas()
    is_spam = scored.review_id.isin(range(len(spam)))
    false_positive_rate, recall = scored.groupby(is_spam).is_suspicious.mean()
    record_property("recall", recall)
    record_property("false_alarms", false_positive_rate)
    assert recall >= 0.7 and false_positive_rate <= 0.002


def test_seasonal_peak_at_high_volume_listing_is_not_flagged_as_burst(spark, tmp_path):
    days = {1: [1] * 900 + [2] * 100, 2: [1] * 300 + [2] * 700}
    events = (
        (listing, datetime(2024, 7, day)) for listing in days for day in days[listing]
    )
    reviews = records(
        "review_id property_id created_at is_deleted",
        *((review_id, *review, False) for review_id, review in enumerate(events)),
    )
    scored = jobs.suspicious_reviews(spark, write_tables(tmp_path, reviews=reviews))
    assert collect_rows(scored.select("signals").distinct()) == [("no_booking",)]


def test_nightly_prices_cover_every_listing_and_night(spark, odd_source):
    prices = jobs.dynamic_nightly_prices(spark, odd_source, horizon=9).where(
        "nightly_price > 0"
    )
    expected = """SELECT property_id, DATE '2025-07-01' + unnest(range(9))::INT AS night
                  FROM property_listings"""
    assert_matches_sql(prices.select("property_id", "night"), expected, odd_source)


def test_nightly_prices_beat_base_prices_on_holdout_bookings(spark, sample):
    stay_count, error_ratio = measure(
        sample,
        jobs.dynamic_nightly_prices(spark, sample, first_night=date(2025, 5, 1)),
        """SELECT count(*), median(abs(nightly_price / paid - 1)) / median(abs(listed / paid - 1))
           FROM (SELECT property_id, check_in AS night,
                        total_amount / (check_out - check_in) AS paid
                 FROM bookings
                 WHERE created_at >= '2025-05-01' AND check_out > check_in AND total_amount > 0)
           NATURAL JOIN result
           NATURAL JOIN (SELECT property_id, base_price AS listed FROM property_listings)""",
    )
    assert stay_count > 500 and error_ratio <= 0.7


def test_nightly_prices_recover_season_weekend_and_rating_effects(spark, tmp_path):
    def get_true_price(listing: int, night: date) -> float:
        season_factor = 1.3 if night.month == (7, 8)[listing % 2] else 1.0
        weekend_factor = 1.2 if night.weekday() in (4, 5) else 1.0
        return 100 * season_factor * weekend_factor * (1.1 if listing < 10 else 1.0)

    rng, bookings = random.Random(3), []
    for booking_id in range(8000):
        listing, nights = rng.randrange(20), rng.randint(1, 4)
        arrival = date(2023, 7, 1) + timedelta(rng.randrange(720))
        amount = sum(
            get_true_price(listing, arrival + timedelta(night))
            for night in range(nights)
        )
        created = datetime(arrival.year, arrival.month, arrival.day) - timedelta(
            rng.randrange(60)
        )
        stay = (
            arrival,
            arrival + timedelta(nights),
            round(Decimal(amount), 2),
            created,
        )
        bookings.append((booking_id, listing, *stay))
    source = write_tables(
        tmp_path,
        destinations=records("destination_id", (0,), (1,)),
        property_listings=records(
            "property_id destination_id base_price",
            *((n, n % 2, 100) for n in range(20)),
        ),
        bookings=records(
            "booking_id property_id check_in check_out total_amount created_at",
            *bookings,
        ),
        reviews=records(
            "review_id property_id rating is_deleted created_at",
            *(
                (n, n // 10, 5 if n < 100 else 3, False, datetime(2024, 1, 1))
                for n in range(200)
            ),
        ),
    )
    prices = jobs.dynamic_nightly_prices(spark, source).collect()
    errors = [float(row.nightly_price) / get_true_price(*row[:2]) - 1 for row in prices]
    assert len(errors) == 20 * 90 and np.abs(errors).max() < 0.04


def test_nightly_prices_increase_with_booking_pace(spark, tmp_path):
    def build_stay(
        listing: int, night: date, prior_count: int, amount: Decimal | None
    ) -> tuple:
        created = datetime.fromordinal(
            night.toordinal() - night.weekday() - 40 + prior_count
        )
        return listing, night, night + timedelta(1), amount, created

    rng, stays = random.Random(6), []
    for listing in range(5):
        for week in range(70):
            monday = date(2024, 1, 1) + timedelta(weeks=week)
            for i in range(rng.randint(1, 6)):
                amount = round(Decimal(100 * (i + 1) ** 0.2), 2)
                stays.append(
                    build_stay(listing, monday + timedelta(rng.randrange(7)), i, amount)
                )
    peak_night = date(2025, 7, 21)
    stays += [build_stay(0, peak_night, i, None) for i in range(5)]
    source = write_tables(
        tmp_path,
        property_listings=records(
            "property_id base_price", *((n, 100) for n in range(5))
        ),
        bookings=records(
            "booking_id property_id check_in check_out total_amount created_at",
            *((booking_id, *stay) for booking_id, stay in enumerate(stays)),
        ),
    )
    prices = jobs.dynamic_nightly_prices(spark, source, horizon=30).collect()
    pace_factors = {
        row.property_id: row.pace_factor for row in prices if row.night == peak_night
    }
    assert pace_factors[0] / pace_factors[1] == pytest.approx(6**0.2, rel=0.03)
