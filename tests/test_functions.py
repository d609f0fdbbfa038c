"""Tests for column expressions, using plain Python arithmetic as the reference."""

import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stayflow.functions import text
from stayflow.functions.exact import Mean, clamp, divide_rounded, round_measure
from stayflow.pricing.rules import optimal_price

few_large_examples = settings(
    max_examples=5, deadline=None, database=None, derandomize=True
)


def half_away_from_zero(value: Fraction) -> int:
    magnitude = math.floor(abs(value) + Fraction(1, 2))
    return magnitude if value >= 0 else -magnitude


def evaluate_expressions(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


@few_large_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(1, 10**15)), min_size=60
    )
)
@example([(base, 2) for base in range(-3, 4)])
def test_divide_rounded_is_exact_at_and_near_rounding_ties(spark, cases):
    ratios = [
        ((2 * base + 1) * scale + offset, 2 * scale)
        for base, scale in cases
        for offset in (-1, 0, 1)
    ] + cases
    df = spark.createDataFrame(
        [(Decimal(n), d) for n, d in ratios], "n decimal(38,0), d bigint"
    )
    actual = [row[0] for row in df.select(divide_rounded(col("n"), col("d"))).collect()]
    assert actual == [half_away_from_zero(Fraction(*ratio)) for ratio in ratios]


@few_large_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**6), 10**17),
            st.integers(1, 10**10),
            st.integers(100, 3000),
            st.integers(-100, 200),
        ),
        min_size=60,
    )
)
@example([(20001, 2, 1000, 0), (10100, 1, 100, 0), (-20001, 2, 1000, 0)])
def test_optimal_price_matches_exact_arithmetic_rounded_once(spark, cases):
    df = spark.createDataFrame(
        cases, "total bigint, size bigint, demand int, premium int"
    )
    benchmark = Mean(col("total"), col("size"))
    price = optimal_price(benchmark, col("demand") / 1000, col("premium") / 1000)
    expected = [
        Fraction(total, size)
        * (1 + Fraction(15, 100) * Fraction(demand - 1000, 1000))
        * (1 + Fraction(premium, 10_000))
        for total, size, demand, premium in cases
    ]
    actual = [row[0] * 100 for row in df.select(price).collect()]
    assert actual == [half_away_from_zero(cents) for cents in expected]


def test_division_by_zero_and_clamping_null_return_null(spark):
    null_col = lit(None).cast("int")
    assert evaluate_expressions(
        spark, divide_rounded(lit(1), lit(0)), clamp(null_col, 0, 1)
    ) == [None, None]


def test_round_measure_tolerates_floating_point_error_at_ties(spark):
    values = (4.225, 4.2249999999999, 4.2249, -1.005, 1e300)
    rounded = evaluate_expressions(
        spark, *(round_measure(lit(value), 2) for value in values)
    )
    assert rounded == [4.23, 4.23, 4.22, -1.01, 1e300]


def test_tokenizes_multilingual_text_into_words_and_sentences(spark):
    # Synthetic review comment.
    comment = lit("Große Küche! Тихий двор.\n海港 🏖")
    assert evaluate_expressions(
        spark, text.words(comment), text.split_sentences(comment)
    ) == [
        ["große", "küche", "тихий", "двор", "海", "港", "🏖"],
        ["Große Küche", "Тихий двор", "海港 🏖"],
    ]
