"""Guest value scoring by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, unix_date

from stayflow.functions.exact import money_sum_or_zero
from stayflow.operators.grades import with_quantile_grades
from stayflow.sources.scratch import materialize

GUEST_VALUES_TABLE = "guest_value_scores"
TOP_SCORE = 5


def guest_values(stays: DataFrame, listings: DataFrame, report_day: date) -> DataFrame:
    """Compute RFM scores per guest who checked in at any of ``listings`` before ``report_day``.

    The favourite destination is the one with the most stays, with ties broken by lowest ID. Last
    check-in, stay count and total spend are each scored by quintile across these guests, from
    1 (lowest) to 5 (highest). Tied values share the lower score.
    """
    guest_destination_totals = (
        stays.filter(col("user_id").isNotNull() & (col("check_in") < lit(report_day)))
        .join(listings.select("property_id", "destination_id"), "property_id")
        .groupBy("user_id", "destination_id")
        .agg(
            count("*").alias("stays"),
            F.max("check_in").alias("latest"),
            F.sum("total_amount").alias("spend"),
        )
    )
    most_visited = min_by("destination_id", struct(-col("stays"), "destination_id"))
    guest_totals = guest_destination_totals.groupBy("user_id").agg(
        F.sum("stays").alias("stay_count"),
        F.max("latest").alias("last_check_in"),
        money_sum_or_zero("spend").alias("total_spend"),
        most_visited.alias("favourite_destination_id"),
    )
    return with_quantile_grades(
        materialize(guest_totals),
        TOP_SCORE,
        recency_score=unix_date("last_check_in"),
        frequency_score=col("stay_count"),
        spend_score=col("total_spend"),
    )
