"""Predict listing prices from destination, property type and size."""

from __future__ import annotations

import math

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    log1p,
    when,
)

from stayflow.functions.exact import clamp
from stayflow.models.holdout import data_role, is_train
from stayflow.operators.joins import lookup_join
from stayflow.operators.quantiles import exact_quantiles
from stayflow.pricing.segments import SEGMENT_KEYS
from stayflow.quality.cleaning import normalized_property_type
from stayflow.sources.scratch import materialize, materialize_measured

SIZE_COLUMNS = ("max_guests", "bedrooms", "bathrooms")

# Clamp training prices to within this factor of the segment median to limit the impact of typos.
_MAX_PLAUSIBLE_RATIO = 4
_MAX_PLAUSIBLE_SIZE = 30


def predict_listing_prices(listings: DataFrame) -> DataFrame:
    """Return predicted and baseline prices for every listing with a non-null property type.

    The baseline is the segment's median training price. The model is a ridge regression of log
    price, so destination, property type and size have multiplicative effects.
    """
    price = col("base_price")
    eligible_listings = listings.filter(col("property_type").isNotNull()).select(
        "property_id",
        data_role("property_id", price > 0, "unpriced"),
        price,
        *SEGMENT_KEYS,
        *SIZE_COLUMNS,
    )
    df, stats = materialize_measured(
        _with_baseline(eligible_listings), train=count_if(is_train())
    )
    if stats["train"]:
        df = _with_predicted_log_price(df)
    else:
        df = df.withColumn("log_price", lit(None).cast("double"))
    return df.select(
        "property_id",
        "data_role",
        price.alias("actual_price"),
        "baseline_price",
        exp("log_price").alias("model_price"),
    )


def _with_baseline(listings: DataFrame) -> DataFrame:
    train_df = listings.filter(is_train())
    price = col("base_price")
    segment_medians = exact_quantiles(train_df, SEGMENT_KEYS, price, {"median": 50})
    global_median = exact_quantiles(train_df, [], price, {"median": 50}).scalar()
    baseline = coalesce("median", global_median).cast("double")
    return (
        lookup_join(listings, segment_medians, SEGMENT_KEYS)
        .withColumn("baseline_price", baseline)
        .drop("median")
    )


def _with_predicted_log_price(listings: DataFrame) -> DataFrame:
    """Fit the model and add the predicted ``log_price``.

    Listings with identical attributes are aggregated into one weighted example, giving the same fit.
    """
    attributes = [*SEGMENT_KEYS, *SIZE_COLUMNS]
    log_baseline = log("baseline_price")
    max_deviation = math.log(_MAX_PLAUSIBLE_RATIO)
    label = when(
        is_train(),
        clamp(
            log("base_price"),
            log_baseline - max_deviation,
            log_baseline + max_deviation,
        ),
    )
    examples = listings.groupBy(*attributes).agg(
        avg(label).alias("label"), count(label).alias("weight")
    )
    features = _features()
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**15
    )
    encoded_df = materialize(
        hasher.transform(examples.withColumns(features)).drop(*features)
    )
    regression = LinearRegression(
        weightCol="weight", regParam=0.002, maxIter=25, tol=1e-4
    )
    predictions = regression.fit(encoded_df.filter(col("weight") > 0)).transform(
        encoded_df
    )
    log_prices = predictions.select(*attributes, col("prediction").alias("log_price"))
    return lookup_join(listings, log_prices, attributes)


def _features() -> dict[str, Column]:
    features = {
        "place": col("destination_id").cast("string"),
        "kind": normalized_property_type(),
    }
    for size_col in SIZE_COLUMNS:
        clamped_size = clamp(col(size_col), 0, _MAX_PLAUSIBLE_SIZE).cast("double")
        features[f"{size_col}_linear"] = clamped_size
        features[f"{size_col}_log"] = log1p(clamped_size)
        features[f"{size_col}_unknown"] = clamped_size.isNull().cast("double")
    return features
