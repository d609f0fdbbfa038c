"""Detect benchmark contamination in a training corpus using a positional inverted index.

The corpus is stored as postings ``(term, document, position)``. A phrase is matched by intersecting
the posting lists of its terms, each shifted back by the term's offset in the phrase. The lists of
its two rarest terms are intersected first, leaving so few candidates that the long lists of common
words only need to be probed. The implementation uses only built-in DataFrame functions.

A word is a run of ASCII letters and digits or non-ASCII characters, with A-Z lower-cased. A term is
a word's 64-bit hash.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    lead,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from stayflow.llm.frames import (
    MAX_BROADCAST_ROWS,
    DOCUMENT_KEY,
    broadcast_if_small,
    to_keyed_documents,
    text_or_empty,
    exclude_documents,
)
from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import materialize, materialize_measured

WINDOW_WORDS = 10

# Java matches an enumerated character class with one table lookup, twice as fast as using ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
# Words are never empty, so "" is a safe end-of-document sentinel. Its position is the word count.
_END_MARKER = ""
_OCCURRENCE_KEY = [*DOCUMENT_KEY, "phrase", "start"]
_POSTING_COLUMNS = ["term", *DOCUMENT_KEY, "position"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, ``n_hit`` and matching benchmark ``items`` for each row.

    ``benchmark`` has ``item_id`` and ``text``. ``n_hit`` counts the words covered by any match of
    ``window`` consecutive words of an item, and ``items`` lists those items' ids as sorted strings.
    Shorter items form a single window, and items without words match nothing. Items with a null id
    count towards ``n_hit`` but are omitted from ``items``. Duplicate rows get identical results.
    See ``find_phrases`` for ``slop``.
    """
    phrases, postings, matches = _search_benchmark(
        docs, benchmark, window, slop, id_col, text_col
    )
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("first")
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    covered_end = greatest(F.max("last").over(preceding_window), col("first") - 1)
    hit_counts = (
        matches.withColumn("added", greatest(col("last") - covered_end, lit(0)))
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sum("added").alias("n_hit"))
    )
    phrase_items = phrases.select("phrase", "item").distinct()
    items = (
        lookup_join(
            matches.select(*DOCUMENT_KEY, "phrase").distinct(),
            phrase_items,
            ["phrase"],
            "inner",
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("item")).alias("items"))
    )
    lengths = postings.filter(col("term") == _normalize_term(lit(_END_MARKER)))
    return lookup_join(
        lookup_join(lengths, hit_counts, DOCUMENT_KEY), items, DOCUMENT_KEY
    ).select(
        col("id").alias(id_col),
        col("position").cast("long").alias("n_words"),
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows, unchanged, for which ``find_contamination`` would report no hits."""
    *_, matches = _search_benchmark(docs, benchmark, window, slop, id_col, text_col)
    return exclude_documents(docs, matches, id_col, text_col)


def build_phrase_windows(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return each item's sliding windows as ``item``, ``terms`` and their hash, ``phrase``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    tokenized = items.select(
        col("item_id").cast("string").alias("item"),
        transform(_words(text_or_empty("text")), _normalize_term).alias("all_terms"),
    )
    starts = sequence(lit(1), greatest(size("all_terms") - window + 1, lit(1)))
    return (
        tokenized.select("item", "all_terms", explode(starts).alias("start"))
        .select("item", F.slice("all_terms", "start", window).alias("terms"))
        .filter(size("terms") > 0)
        .withColumn("phrase", xxhash64("terms"))
    )


def build_index(
    docs: DataFrame,
    phrases: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize postings ``(term, id, variant, position)`` for all words or those in ``phrases``.

    A full index can be saved anywhere and reused for later benchmarks.
    """
    words = posexplode(array_append(_words(col("text")), _END_MARKER)).alias(
        "position", "word"
    )
    postings = (
        to_keyed_documents(docs, id_col, text_col)
        .select(*DOCUMENT_KEY, words)
        .select(_normalize_term(col("word")).alias("term"), *DOCUMENT_KEY, "position")
    )
    if phrases is not None:
        end_marker = docs.sparkSession.range(1).select(
            _normalize_term(lit(_END_MARKER)).alias("term")
        )
        postings = _filter_postings(
            postings, end_marker.union(phrases.select(explode("terms")))
        )
    return materialize(postings)


def find_phrases(postings: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return each match's ``id``, ``variant``, ``phrase``, and ``first`` and ``last`` positions.

    With ``slop=0``, matches are exact. Otherwise proximity matching is used: each word may be up to
    ``slop`` positions from its expected position, relative to the phrase's rarest word.
    """
    probes = _rank_probes_by_rarity(postings, phrases)
    rarest_probes = broadcast_if_small(probes.filter(col("rank") == 1))
    candidates = postings.join(rarest_probes, "term").select(
        *DOCUMENT_KEY,
        "phrase",
        (col("position") - col("offset")).alias("start"),
        col("second.term").alias("term"),
        col("second.offset").alias("offset"),
    )
    second_postings = _filter_postings(postings, rarest_probes.select("second.term"))
    pair_matches = lookup_join(
        _with_expected_positions(candidates, slop),
        second_postings,
        _POSTING_COLUMNS,
        "left_semi",
    )

    candidate_starts = materialize(pair_matches.select(*_OCCURRENCE_KEY).distinct())
    variants, metrics = materialize_measured(
        candidate_starts.select("variant").distinct(), count=count("*")
    )
    if metrics["count"] <= MAX_BROADCAST_ROWS:
        postings = postings.join(broadcast(variants), "variant")
    expected_postings = _with_expected_positions(
        lookup_join(candidate_starts, probes, ["phrase"], "inner"), slop
    )
    return (
        lookup_join(postings, expected_postings, _POSTING_COLUMNS, "inner")
        .groupBy(*_OCCURRENCE_KEY, "length")
        .agg(
            count_distinct("rank").alias("found"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        .filter(col("found") == col("length"))
        .select(*DOCUMENT_KEY, "phrase", "first", "last")
    )


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    phrases = materialize(build_phrase_windows(benchmark, window))
    postings = build_index(docs, phrases, id_col, text_col)
    return phrases, postings, materialize(find_phrases(postings, phrases, slop))


def _rank_probes_by_rarity(postings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per phrase word with its rarity ``rank`` and the next rarest, ``second``."""
    terms = phrases.select(
        "phrase",
        size("terms").alias("length"),
        posexplode("terms").alias("offset", "term"),
    ).distinct()
    term_counts = lookup_join(terms, postings.groupBy("term").count(), ["term"])
    rarity_window = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("count"), "offset"
    )
    probe = struct("term", "offset")
    rank_cols = {
        "rank": row_number().over(rarity_window),
        "second": coalesce(lead(probe).over(rarity_window), probe),
    }
    return materialize(term_counts.withColumns(rank_cols).drop("count"))


def _with_expected_positions(probes: DataFrame, slop: int) -> DataFrame:
    """Add each ``position`` where the probe's term may occur in a match beginning at ``start``."""
    exact_position = col("start") + col("offset")
    slop_positions = explode(sequence(exact_position - slop, exact_position + slop))
    return probes.withColumn(
        "position", slop_positions if slop else exact_position
    ).drop("second")


def _filter_postings(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return postings.join(broadcast_if_small(terms.distinct()), "term")


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+"), 0)


def _normalize_term(word: Column) -> Column:
    """Lower-case A-Z and hash. ``lower`` is much faster than ``translate`` but folds non-ASCII."""
    is_ascii = length(word) == octet_length(word)
    ascii_lowered = translate(word, ascii_uppercase, ascii_lowercase)
    return xxhash64(when(is_ascii, lower(word)).otherwise(ascii_lowered))
