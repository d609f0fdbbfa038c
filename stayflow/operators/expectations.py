"""Named data-quality rules that either drop the failing rows or only count them."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct


class Rule(NamedTuple):
    """A SQL condition that every row should meet. A row fails if it evaluates to false or null."""

    name: str
    condition: str

    def holds(self) -> Column:
        """Return the nullable predicate, for filters and ``when``, which treat null as false."""
        return expr(self.condition)

    def fails(self) -> Column:
        return ~self.holds().eqNullSafe(True)


def expect_or_drop(
    df: DataFrame, rules: Sequence[Rule], observation: Observation | None = None
) -> DataFrame:
    """Keep the rows that pass every rule.

    If given, ``observation`` records ``checked_rows`` and each rule's failure count in the same
    pass that computes the result.
    """
    if observation is not None:
        df = df.observe(observation, *_counters(rules))
    return df.filter(reduce(operator.and_, (rule.holds() for rule in rules)))


def failure_counts(
    df: DataFrame, rules: Sequence[Rule], keys: Sequence[str]
) -> DataFrame:
    """Compute ``checked_rows`` and ``failed_rows`` per rule and group in a single pass."""
    rule_results = (
        struct(lit(rule.name).alias("rule_name"), col(rule.name).alias("failed_rows"))
        for rule in rules
    )
    counts = df.groupBy(*keys).agg(*_counters(rules))
    unpivoted = counts.select(*keys, "checked_rows", inline(array(*rule_results)))
    return unpivoted.select("rule_name", *keys, "checked_rows", "failed_rows")


def _counters(rules: Sequence[Rule]) -> list[Column]:
    failures = (count_if(rule.fails()).alias(rule.name) for rule in rules)
    return [count("*").alias("checked_rows"), *failures]
