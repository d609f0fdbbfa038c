"""The chance that a booking is cancelled, from what is known when it is made."""

from __future__ import annotations

import json
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    from_json,
    lit,
    log1p,
    lower,
    pmod,
    trim,
    when,
    xxhash64,
    zeroifnull,
)

from stayflow.functions.dates import lead_days, month_start, nights
from stayflow.functions.exact import money_sum_or_zero
from stayflow.models.holdout import data_role, is_train
from stayflow.quality.cleaning import normalized_property_type
from stayflow.sources.scratch import materialize_measured
from stayflow.stays.selection import is_cancelled

_NUMERIC_FEATURES = (
    "lead_days",
    "nights",
    "guests_count",
    "total_amount",
    "base_price",
)
# Every kind of home is hashed to one of this many weights.
_NUM_CATEGORICAL_WEIGHTS = 2**14
# The ridge penalty, in bookings: it holds a rare kind near the average and fades for a common one.
_REGULARIZATION = 2.0


def with_cancellation_risk(reservations: DataFrame, listings: DataFrame) -> DataFrame:
    """A probability for every reservation at a known listing, by logistic regression.

    Only completed and cancelled bookings have an outcome to learn from; the rest are ``open``.
    """
    outcome = when(col("status").isin("cancelled", "completed"), is_cancelled())
    kind = normalized_property_type().alias("kind")
    homes = listings.select("property_id", "destination_id", kind, "base_price")
    rows, train = materialize_measured(
        reservations.join(homes, "property_id")
        .withColumns({"lead_days": lead_days(), "nights": nights()})
        .select(
            "booking_id",
            data_role("booking_id", outcome.isNotNull(), "open"),
            outcome.alias("was_cancelled"),
            "destination_id",
            "check_in",
            "status",
            "kind",
            *_NUMERIC_FEATURES,
        ),
        size=count_if(is_train()),
        cancelled=count_if(is_train() & col("was_cancelled")),
    )
    if 0 < train["cancelled"] < train["size"]:
        probability = _fit(rows.filter(is_train()), train["size"])
    else:
        # With one outcome or none there is nothing to tell apart: use the smoothed share.
        probability = lit((train["cancelled"] + 1) / (train["size"] + 2))
    return rows.withColumn("cancel_probability", probability)


def revenue_at_risk(
    reservations: DataFrame, listings: DataFrame, as_of: date
) -> DataFrame:
    """Per destination and arrival month, the open bookings' amount and what will likely be lost.

    A booking is open if it arrives on ``as_of`` or later, and its status is neither cancelled nor
    completed in any spelling.
    """
    settled = (
        lower(trim("status"))
        .isin("cancelled", "canceled", "completed")
        .eqNullSafe(True)
    )
    amount = col("total_amount")
    lost = F.sum(amount * col("cancel_probability"))
    return (
        with_cancellation_risk(reservations, listings)
        .filter(~settled & (col("check_in") >= lit(as_of)))
        .groupBy("destination_id", month_start("check_in").alias("check_in_month"))
        .agg(
            count("*").alias("open_bookings"),
            money_sum_or_zero(amount).alias("open_amount"),
            F.sum("cancel_probability").alias("expected_cancellations"),
            zeroifnull(lost).alias("expected_loss"),
        )
    )


def _fit(train: DataFrame, size: int) -> Column:
    """The fitted model as a plain expression, so that scoring stays in generated code."""
    kind, numbers = xxhash64("kind"), {}
    for name in _NUMERIC_FEATURES:
        usable = when(col(name) >= 0, col(name).cast("double"))
        numbers[f"log_{name}"] = zeroifnull(log1p(usable))
        numbers[f"no_{name}"] = usable.isNull().cast("double")
    label = col("was_cancelled").cast("double")
    examples = train.withColumns({**numbers, "kinds": array(kind), "label": label})
    hashing = HashingTF(
        inputCol="kinds", outputCol="hashed_kind", numFeatures=_NUM_CATEGORICAL_WEIGHTS
    )
    assembly = VectorAssembler(
        inputCols=[*numbers, "hashed_kind"], outputCol="features"
    )
    model = LogisticRegression(
        regParam=_REGULARIZATION / size, standardization=False, maxIter=25, tol=1e-5
    ).fit(assembly.transform(hashing.transform(examples)))

    weights = model.coefficients.toArray().tolist()
    per_kind = from_json(lit(json.dumps(weights[len(numbers) :])), "array<double>")
    # HashingTF places a long by the same Murmur3 hash as the SQL function.
    log_odds = per_kind[pmod(F.hash(kind), _NUM_CATEGORICAL_WEIGHTS)] + model.intercept
    log_odds += sum(
        number * weight for number, weight in zip(numbers.values(), weights)
    )
    return 1 / (1 + exp(-log_odds))
