"""Test the corpus jobs and pipeline on realistic tables against SQL or reference results."""

import zlib
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stayflow.llm import jobs, sql
from stayflow.llm.__main__ import main
from stayflow.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    build_edge_case_documents,
)
from tests.llm.test_pii import find_spans_reference
from tests.llm.test_simhash import (
    UINT64_MASK,
    compute_simhash_reference,
    find_near_duplicate_pairs,
    find_connected_components,
)
from tests.llm.test_substring_dedup import deduplicate_substrings_reference


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    """Return the path to 200 documents with duplicates, junk text, PII and benchmark passages."""
    return str(data_dir / "sf0.001")


def read_table_rows(corpus: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(f"{corpus}/{table}.parquet", columns=list(columns))
    return list(zip(*rows.to_pydict().values()))


@pytest.fixture(scope="module")
def docs(corpus) -> list[tuple]:
    return read_table_rows(corpus, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("job", "query"),
    [
        (jobs.exact_duplicates, sql.EXACT_DUPLICATES),
        (jobs.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["exact_duplicates", "benchmark_overlap"],
)
def test_job_matches_sql(spark, sample, job, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample}/{table}.parquet").to_view(table)
        result_df = job(spark, sample)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert collect_row_counts(result_df) == Counter(expected.fetchall())


def test_personal_data_matches_reference(spark, corpus, docs):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data(spark, corpus).collect()
    }
    for doc_id, text in docs:
        spans, row = find_spans_reference(text), rows_by_id[doc_id]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        kind_counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == (
            kind_counts["email"],
            kind_counts["ip"],
            kind_counts["card"],
            kind_counts["phone"],
        )
        assert row.base_sha256 == sha256(serialized.encode()).hexdigest()
        assert row.spans.startswith(serialized) and (row.spans != serialized) == (
            "token =" in text.lower()
        )


def test_repeated_passages_match_reference(spark, corpus, docs):
    assert collect_row_counts(jobs.repeated_passages(spark, corpus)) == Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in deduplicate_substrings_reference(
            docs, 200
        )
    )


def test_near_duplicates_match_reference(spark, corpus, docs):
    fingerprints = {doc_id: compute_simhash_reference(text) for doc_id, text in docs}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(fingerprints.values())
    )
    assert collect_row_counts(jobs.near_duplicates(spark, corpus)) == Counter(
        (
            doc_id,
            f"{value & UINT64_MASK:016x}",
            min(n for n in fingerprints if fingerprints[n] in components[value]),
        )
        for doc_id, value in fingerprints.items()
    )


def test_balanced_shards(spark, sample):
    assignments = jobs.balanced_shards(spark, sample).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert assignments.doc_id.is_unique and len(assignments) == 1000
    assert sizes.index.tolist() == list(range(40)) and sizes.max() < 1.03 * sizes.mean()


def test_archived_pages_via_cli(spark, corpus, tmp_path):
    main(["archived_pages", "--source", corpus, "--output", f"{tmp_path}/out"])
    pages = (
        (page_id, html.encode())
        for page_id, html in read_table_rows(corpus, "pages", "page_id", "html")
    )
    assert collect_row_counts(spark.read.parquet(f"{tmp_path}/out")) == Counter(
        (page_id, len(raw), b32encode(sha1(raw).digest()).decode(), "response", None)
        for page_id, raw in pages
    )


def test_language_model_beats_baseline_on_held_out_text(spark, corpus):
    scored_rows = jobs.language_model_scores(spark, corpus).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 1) for row in scored_rows
    )
    assert scored_rows[0].train_tokens == sum(
        row.n_tokens for row in scored_rows if not row.held_out
    )
    beats_baseline = [row.score > row.base_score for row in scored_rows if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)


def test_each_stage_drops_only_its_targeted_injected_document(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    texts = dict(read_table_rows(sample, "documents", "doc_id", "text"))
    high_quality_texts = [
        texts[n]
        for n, label in read_table_rows(sample, "labels", "doc_id", "quality")
        if label
    ]
    # Reversing the word order preserves quality while avoiding matches with other documents.
    unique_texts = [
        " ".join(text.split()[::-1])
        for text in sorted(set(high_quality_texts), key=len)[-40::10]
    ]
    benchmark_text = read_table_rows(sample, "benchmark", "text")[0][0]
    injected_docs = {
        5000: unique_texts[0],
        5001: unique_texts[0].replace(" ", "### "),
        5002: unique_texts[1],
        5003: unique_texts[1],
        5004: unique_texts[2],
        5005: unique_texts[2].replace(" ", "  "),
        5006: f"{unique_texts[3]} {benchmark_text}",
    }
    extra_rows = [
        {"doc_id": n, "text": text}
        for n, text in [*injected_docs.items(), *build_edge_case_documents()]
    ]
    table = pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat(name, len(table)))

    *filters, (_, tokenize) = corpus_pipeline.STAGES
    docs_df, expected_ids = spark.createDataFrame(table), set(injected_docs)
    for (_, stage), dropped_id in zip(filters, (5001, 5002, 5005, 5006), strict=True):
        docs_df = materialize(stage(spark, docs_df, sample))
        expected_ids.remove(dropped_id)
        assert docs_df.columns == table.column_names
        assert {row.doc_id for row in docs_df.select("doc_id").collect()} & set(
            injected_docs
        ) == expected_ids
    assert docs_df.count() > 700
    decoded_df = tokenize(spark, docs_df, sample).select("doc_id", "decoded_sha256")
    assert collect_row_counts(decoded_df) == collect_row_counts(
        docs_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    )


def test_pipeline_handles_empty_tables(spark, corpus, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_table = pq.read_schema(f"{corpus}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
