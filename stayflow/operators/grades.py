"""Quantile binning by global rank, without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, call_function, col, lit, when

from stayflow.operators.running import (
    magnitude_band,
    sum_before,
    sum_overall,
    with_running_aggregates,
)


def with_quantile_grades(df: DataFrame, grades: int, **measures: Column) -> DataFrame:
    """Add a quantile grade from 1 to ``grades`` per numeric measure; ties get the same grade.

    A value strictly greater than ``k`` of the ``n`` values gets ``1 + floor(grades * k / n)``.
    Nulls are not counted and get a null grade. Only each grade's lower bound is collected, so the
    input rows themselves are not shuffled. ``df`` is scanned several times.
    """
    if grades < 1:
        raise ValueError("grades must be at least 1")
    lower_bounds = _grade_lower_bounds(df, grades, measures).collect()

    def build_grade_column(name: str) -> Column:
        candidate_grades = (
            when(measures[name] >= lit(bound.value), bound.grade)
            for bound in lower_bounds
            if bound.measure == name
        )
        return array_max(array(lit(None).cast("int"), *candidate_grades))

    return df.withColumns({name: build_grade_column(name) for name in measures})


def _grade_lower_bounds(
    df: DataFrame, grades: int, measures: dict[str, Column]
) -> DataFrame:
    """Return the minimum value of each non-empty grade for each measure."""
    value_counts = (
        df.select(*(value.alias(name) for name, value in measures.items()))
        .unpivot([], list(measures), "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("measure", "value")
        .count()
    )
    value, count = col("value"), col("count")
    ranked = with_running_aggregates(
        value_counts,
        ["measure"],
        order=value,
        band=magnitude_band(value),
        below=sum_before(count),
        total=sum_overall(count),
    )
    grade = 1 + call_function("div", col("below") * grades, col("total"))
    return ranked.groupBy("measure", grade.alias("grade")).agg(
        F.min(value).alias("value")
    )
