"""Detect PII spans with weak supervision, using only built-in DataFrame functions.

Regexes generate candidates, on which format, gazetteer and context labelers vote. Spark counts how
often each combination of votes and shapes occurs in the whole corpus. From that table, whose size
is fixed by the number of labelers, expectation-maximisation estimates each labeler's accuracy,
and its soft labels train a logistic span classifier, which is applied as a column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    exp,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stayflow.llm import label_model
from stayflow.llm.frames import DOCUMENT_KEY, to_keyed_documents
from stayflow.llm.logistic import fit_logistic
from stayflow.llm.pii_labelers import (
    PREFILTER_PATTERNS,
    PII_TYPES,
    CANDIDATE_PATTERNS,
    SHAPE_FEATURES,
    LABELER_VOTES,
    dispatch_by_pattern,
    build_candidate_flags,
)
from stayflow.operators.joins import lookup_join
from stayflow.sources.scratch import materialize

_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler accuracies, and a weight for each labeler, shape feature and PII type."""

    accuracies: dict[str, float]
    weights: dict[str, float]

    def probability(self) -> Column:
        logit = sum(
            self.weights[name] * flag.cast("double")
            for name, flag in _build_feature_columns().items()
        )
        return 1 / (1 + exp(-logit))


def detect_pii(
    docs: DataFrame,
    threshold: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and its ``spans`` of ``(kind, start, end, certain, probability)``.

    Spans are sorted by kind in ``PII_TYPES`` order, then by start. Offsets are in code points and
    end-exclusive. Well-formed e-mail addresses, IPv4 addresses, card numbers and international
    phone numbers are ``certain`` and always reported. Other candidates are included if their
    probability is at least ``threshold`` and they overlap no certain or earlier span.

    Null and empty texts have no spans. Duplicate rows get equal spans and count once in training.
    """
    candidates = find_candidate_spans(docs, id_col, text_col)
    scored = candidates.withColumn(
        "probability", train_span_classifier(candidates).probability()
    )
    accepted = when(col("certain"), col("well_formed"))
    spans = _drop_overlapping_spans(
        scored.filter(accepted.otherwise(col("probability") >= threshold))
    )

    rank = array_position(lit(list(PII_TYPES)), col("kind")).alias("rank")
    sorted_spans = sort_array(
        collect_list(struct(rank, "kind", "start", "end", "certain", "probability"))
    )
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        transform(sorted_spans, lambda span: span.dropFields("rank")).alias("spans")
    )
    return lookup_join(
        to_keyed_documents(docs, id_col, text_col), spans_by_doc, DOCUMENT_KEY
    ).select(col("id").alias(id_col), coalesce("spans", array()).alias("spans"))


def find_candidate_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Materialize each candidate's document key, ``kind``, ``start``, ``end``, votes and shapes."""
    text = col("text")
    flagged_docs = to_keyed_documents(docs, id_col, text_col).withColumns(
        {name: text.rlike(pattern) for name, pattern in PREFILTER_PATTERNS.items()}
    )
    matches = (
        struct(
            lit(pattern_idx).alias("proposer"),
            when(col(p.hint), regexp_extract_all(text, lit(p.pattern), 0)).alias(
                "value"
            ),
        )
        for pattern_idx, p in enumerate(CANDIDATE_PATTERNS)
    )
    non_empty_matches = F.filter(
        array(*matches), lambda match: size(match["value"]) > 0
    )
    # Spark does not return match offsets, so derive them from cumulative match and gap lengths.
    matches_with_gaps = arrays_zip(
        "value", "gap", F.slice("gap", 2, size("value")).alias("next_gap")
    )
    before = right("gap", lit(_CONTEXT_CHARACTERS))
    after = left("next_gap", lit(2))
    candidates = (
        flagged_docs.select(*DOCUMENT_KEY, "text", inline(non_empty_matches))
        .withColumn("gap", dispatch_by_pattern(lambda p: split(text, p.pattern)))
        .select(
            *DOCUMENT_KEY,
            "proposer",
            posexplode(matches_with_gaps).alias("number", "match"),
        )
        .select(*DOCUMENT_KEY, "proposer", "number", "match.*")
        .filter(col("value").isNotNull())
        .select(
            *DOCUMENT_KEY,
            "proposer",
            "number",
            length("gap").alias("skipped"),
            length("value").alias("length"),
            *(
                flag.alias(name)
                for name, flag in build_candidate_flags(
                    col("value"), before, after
                ).items()
            ),
        )
        .distinct()
    )
    cumulative_window = Window.partitionBy(*DOCUMENT_KEY, "proposer").orderBy("number")
    end = F.sum(col("skipped") + col("length")).over(cumulative_window)
    return materialize(
        candidates.select(
            *DOCUMENT_KEY,
            dispatch_by_pattern(lambda p: lit(p.kind)).alias("kind"),
            dispatch_by_pattern(lambda p: lit(p.certain)).alias("certain"),
            (end - col("length")).alias("start"),
            end.alias("end"),
            *LABELER_VOTES,
            *SHAPE_FEATURES,
        )
    )


def train_span_classifier(candidates: DataFrame) -> SpanClassifier:
    """Train on all candidates, aggregated to one row per PII type and combination of flags."""
    features = _build_feature_columns()
    feature_counts = candidates.groupBy(*features.values()).count().collect()
    table = np.array(sorted(feature_counts), float).reshape(-1, len(features) + 1)
    flags, counts = table[:, :-1], table[:, -1]
    votes = flags[:, : len(LABELER_VOTES)] * list(LABELER_VOTES.values())
    accuracies = label_model.fit_accuracies(votes, counts)
    weights = fit_logistic(flags, label_model.posterior(votes, accuracies), counts)
    return SpanClassifier(
        dict(zip(LABELER_VOTES, accuracies.tolist())),
        dict(zip(features, weights.tolist())),
    )


def _build_feature_columns() -> dict[str, Column]:
    flags = {name: col(name) for name in (*LABELER_VOTES, *SHAPE_FEATURES)}
    return flags | {pii_type: col("kind") == pii_type for pii_type in PII_TYPES}


def _drop_overlapping_spans(spans: DataFrame) -> DataFrame:
    preceding_window = Window.partitionBy(*DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sort_keys = (col("start"), ~col("certain"), -col("end"), col("kind"))
    max_previous_end = F.max("end").over(preceding_window.orderBy(*sort_keys))
    next_certain_start = F.min(when(col("certain"), col("start"))).over(
        preceding_window.orderBy(*(key.desc() for key in sort_keys))
    )
    overlaps = coalesce(
        (max_previous_end > col("start")) | (next_certain_start < col("end")),
        lit(False),
    )
    return spans.withColumn("stays", col("certain") | ~overlaps).filter("stays")
