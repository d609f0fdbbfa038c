"""Small synthetic corpora built from random syllables, including edge-case rows."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """id variant row salt digest count size start end score shard fingerprint tokens term
    position spans kept learned _block _word""".split()

_SYLLABLES = "ka lo mi su ten ra vé ño Bu do el ing".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def build_edge_case_documents() -> list[Document]:
    """Return null, empty, blank and very long texts, duplicate texts, rows and ids, and null ids."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 60)
    duplicate_row_text = generate_text(rng, 50)
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\x0b\x0c\r"),
        (903, "Ünï 😀 ÉCOLE\x00nul nbsp line\x1cfile İ"),
        (904, generate_text(rng, 25_000)),
        (905, "a" * 40_000),
        (906, duplicate_text),
        (-907, duplicate_text),
        (908, duplicate_row_text),
        (908, duplicate_row_text),
        (909, generate_text(rng, 40)),
        (909, generate_text(rng, 45)),
        (None, generate_text(rng, 30)),
        (None, duplicate_text),
        (None, None),
        (2**62, "one"),
    ]


def create_documents_df(
    spark: SparkSession, docs: Iterable[Document], id_col: str = "doc_id"
) -> DataFrame:
    """Create a three-partition DataFrame of documents, with extra columns to test name clashes."""
    docs = list(docs)
    columns = {
        id_col: pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        **{
            name: pa.array([name] * len(docs), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect rows into a Counter for unordered comparison, converting arrays to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.collect()))


def build_expected_row_counts(docs: Iterable[Document]) -> Counter:
    """Return the expected result of ``collect_row_counts(create_documents_df(spark, docs))``."""
    return Counter((*doc, *CONFLICTING_COLUMNS) for doc in docs)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory allocated by Python and NumPy while running ``func``."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
