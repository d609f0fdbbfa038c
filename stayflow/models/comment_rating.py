"""Predict ratings from comment text, training on reviews that have both a comment and a rating."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from stayflow.functions.exact import clamp
from stayflow.functions.text import has_text, words
from stayflow.models.holdout import data_role, is_train
from stayflow.quality.cleaning import RATING_SCALE, current_reviews, has_valid_rating
from stayflow.sources.scratch import materialize

# L2 penalty in units of reviews: shrinkage decreases as the training set grows.
_REGULARIZATION = 2.0


def get_commented_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest record of each review, if it is active and has a comment."""
    return current_reviews(reviews).filter(has_text(col("comment")))


def with_text_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``features``: L2-normalized, hashed unigram and bigram counts of the full text."""
    tokens_df = df.withColumn("_words", words(col(text_col)))
    bigrams_df = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(tokens_df)
    terms_df = bigrams_df.withColumn("_terms", concat("_words", "_pairs"))
    hashed_df = HashingTF(
        inputCol="_terms", outputCol="_counts", numFeatures=2**16
    ).transform(terms_df)
    normalized_df = Normalizer(inputCol="_counts", outputCol="features").transform(
        hashed_df
    )
    return normalized_df.select(*df.columns, "features")


@dataclass(frozen=True)
class CommentRatingModel:
    """Ridge regression of ratings on text features. Model size is independent of the vocabulary."""

    mean_rating: float
    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> CommentRatingModel:
        """Fit on ``features``, ``rating`` and ``weight``; if empty, predict the scale midpoint."""
        weight = col("weight")
        total_weight, weighted_sum = train_df.agg(
            F.sum(weight), F.sum(weight * col("rating"))
        ).first()
        if not total_weight:
            return cls(sum(RATING_SCALE) / 2, None)
        regression = LinearRegression(
            labelCol="rating",
            weightCol="weight",
            regParam=_REGULARIZATION / total_weight,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        return cls(weighted_sum / total_weight, regression.fit(train_df))

    def rate(self, df: DataFrame) -> DataFrame:
        """Replace the ``features`` column with ``predicted_rating``."""
        passthrough_cols = df.drop("features").columns
        if self.regression is None:
            return df.select(
                *passthrough_cols, lit(self.mean_rating).alias("predicted_rating")
            )
        clamped_rating = clamp(col("prediction"), *RATING_SCALE)
        return self.regression.transform(df).select(
            *passthrough_cols, clamped_rating.alias("predicted_rating")
        )


def predict_comment_ratings(reviews: DataFrame) -> DataFrame:
    """Predict a rating for every active review with a comment, including unrated reviews."""
    role = data_role("review_id", has_valid_rating(), "unrated")
    encoded_df = with_text_features(get_commented_reviews(reviews), "comment")
    features_df = materialize(
        encoded_df.select("review_id", role, "rating", "features")
    )
    return CommentRatingModel.fit(
        features_df.filter(is_train()).withColumn("weight", lit(1))
    ).rate(features_df)
