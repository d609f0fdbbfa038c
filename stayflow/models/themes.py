"""Review themes and their sentiment for each listing.

A theme is a community in the word adjacency graph, such as "bathroom, linen, spotless". Every term
is assigned to one, regardless of language. A review can cover several themes, so classification is
per sentence: a majority vote of its terms picks the theme, and the comment rating model predicts
the sentiment. Sentences are deduplicated so that each is classified only once.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    inline,
    mode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stayflow.functions.text import split_sentences, words
from stayflow.models.comment_rating import (
    CommentRatingModel,
    get_commented_reviews,
    with_text_features,
)
from stayflow.operators.communities import detect_communities
from stayflow.operators.joins import lookup_join
from stayflow.operators.ranking import descending_order, top_k_per_group
from stayflow.quality.cleaning import has_valid_rating
from stayflow.sources.scratch import materialize

# Fallback theme for sentences that contain only stop words or punctuation.
OTHER_THEME = "other"
# A predicted rating more than this many stars from the mean counts as praise or a complaint.
SENTIMENT_MARGIN = 0.25

_LABEL_WORDS = 4


def extract_listing_themes(
    reviews: DataFrame, listings: DataFrame, per_listing: int = 3
) -> DataFrame:
    """Return the top themes and their sentiment counts for each known listing with comments.

    Themes are ranked by praise plus complaint mentions, so purely neutral themes rank last.
    """
    sentences = materialize(
        get_commented_reviews(reviews)
        .select("property_id", "rating", explode_outer(split_sentences(col("comment"))))
        .toDF("property_id", "rating", "sentence")
        .fillna({"sentence": ""})
        .withColumn("sentence_id", xxhash64("sentence"))
    )
    occurrences = col("count")
    rating_delta = col("lean")
    theme_counts = materialize(
        sentences.groupBy("property_id", "sentence_id")
        .count()
        .join(_classify_sentences(sentences), "sentence_id")
        .groupBy("property_id", "theme")
        .agg(
            F.sum(occurrences).alias("mention_count"),
            F.sum(
                when(rating_delta > SENTIMENT_MARGIN, occurrences).otherwise(0)
            ).alias("praise_count"),
            F.sum(
                when(rating_delta < -SENTIMENT_MARGIN, occurrences).otherwise(0)
            ).alias("complaint_count"),
        )
        .join(listings.select("property_id"), "property_id")
    )
    praise = col("praise_count")
    complaints = col("complaint_count")
    order = [(praise + complaints).desc(), *descending_order("mention_count", "theme")]
    top_themes = top_k_per_group(
        theme_counts, ["property_id"], order, per_listing, "theme_rank"
    )
    mentions = theme_counts.groupBy("property_id").agg(
        F.sum("mention_count").alias("all_mentions")
    )
    sentiment = when(praise > complaints, "praise").when(
        praise < complaints, "complaint"
    )
    return top_themes.join(mentions, "property_id").select(
        "property_id",
        "theme_rank",
        *theme_counts.columns[1:],
        (col("mention_count") / col("all_mentions")).alias("mention_share"),
        sentiment.otherwise("neutral").alias("sentiment"),
    )


def _classify_sentences(sentences: DataFrame) -> DataFrame:
    """Return each distinct sentence's ``theme`` and ``lean`` (predicted minus mean rating)."""
    valid_rating = when(has_valid_rating(), col("rating"))
    distinct_sentences = sentences.groupBy("sentence_id", "sentence").agg(
        count("*").alias("count"),
        avg(valid_rating).alias("rating"),
        count(valid_rating).alias("weight"),
    )
    distinct_sentences = materialize(
        with_text_features(_with_terms(distinct_sentences), "sentence")
    )
    model = CommentRatingModel.fit(distinct_sentences.filter(col("weight") > 0))
    rating_delta = (col("predicted_rating") - model.mean_rating).alias("lean")
    scored = model.rate(distinct_sentences).select("sentence_id", rating_delta)
    classified = scored.join(
        _assign_majority_theme(
            distinct_sentences, _assign_term_themes(distinct_sentences)
        ),
        "sentence_id",
        "left",
    )
    return materialize(classified.fillna({"theme": OTHER_THEME}))


def _assign_term_themes(distinct_sentences: DataFrame) -> DataFrame:
    """Map each ``term`` to a ``theme``, labelled with that theme's most frequent terms."""
    by_term = distinct_sentences.select(explode("terms").alias("id"), "count").groupBy(
        "id"
    )
    next_terms = F.slice("terms", 2, size("terms"))
    bigrams = distinct_sentences.select(
        inline(arrays_zip("terms", next_terms)), "count"
    )
    term_communities = materialize(
        detect_communities(
            by_term.agg(F.sum("count").alias("uses")),
            bigrams.toDF("a", "b", "weight").dropna(),
        )
    )
    top_terms = top_k_per_group(
        term_communities,
        ["community"],
        descending_order("uses", "id"),
        _LABEL_WORDS,
        "place",
    )
    label = array_join(sort_array(collect_list(struct("place", "id")))["id"], ", ")
    theme_labels = top_terms.groupBy("community").agg(label.alias("theme"))
    return lookup_join(term_communities, theme_labels, ["community"]).select(
        col("id").alias("term"), "theme"
    )


def _with_terms(sentences: DataFrame) -> DataFrame:
    remover = StopWordsRemover(inputCol="words", outputCol="terms", locale="en_US")
    return remover.transform(
        sentences.withColumn("words", words(col("sentence")))
    ).drop("words")


def _assign_majority_theme(
    distinct_sentences: DataFrame, term_themes: DataFrame
) -> DataFrame:
    """Assign each sentence the most common theme among its terms."""
    terms = distinct_sentences.select("sentence_id", explode("terms").alias("term"))
    votes = lookup_join(terms, term_themes, ["term"]).groupBy("sentence_id")
    return votes.agg(mode("theme", deterministic=True).alias("theme"))
