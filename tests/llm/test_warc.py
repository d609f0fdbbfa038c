"""Test that WARC archives round-trip regardless of split boundaries."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when

from stayflow.llm.warc import read_warc, write_warc
from stayflow.llm.warc_format import (
    GZIP_MAGIC,
    ArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.compare import settings
from tests.llm.corpora import (
    collect_row_counts,
    build_edge_case_documents,
    generate_text,
    create_documents_df,
)


def read_in_splits(archive: bytes, split_bytes: int) -> list[bytes]:
    size = len(archive)
    return [
        record.block
        for start in range(0, size, split_bytes)
        for record in read_records_in_range(
            io.BytesIO(archive), start, min(start + split_bytes, size), size
        )
    ]


def create_pages_df(spark, docs):
    # Synthetic URL that attempts CRLF header injection.
    url = when(col("page_id") % 2 == 0, "http://example.org/é x\r\nWARC-Type: forged")
    return (
        create_documents_df(spark, docs, "page_id")
        .withColumnRenamed("text", "html")
        .withColumn("url", url)
    )


def test_every_split_size_reads_each_record_once_despite_false_markers():
    nested_record = encode_record({"WARC-Type": "resource"}, b"inner", 6)
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        nested_record,
        b"WARC/1.1\r\n\r\n",
        b"end",
    ]
    # Level 0 stores blocks uncompressed, so the false record markers appear in the raw archive.
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    for split_bytes in range(1, len(archive) + 1):
        assert read_in_splits(archive, split_bytes) == blocks


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("inner_records", [3, 150])
def test_nested_archive_in_payload_is_not_parsed_as_records(level, inner_records):
    rng = random.Random(4)

    def build_archive(blocks):
        return b"".join(
            encode_record({"WARC-Type": "resource"}, b, level) for b in blocks
        )

    nested_archive = build_archive(rng.randbytes(2000) for _ in range(inner_records))
    blocks = [
        b"first",
        nested_archive,
        *(rng.randbytes(3000) for _ in range(40)),
        nested_archive,
    ]
    for split_bytes in (997, 4096, 65_536, 100_000):
        assert read_in_splits(build_archive(blocks), split_bytes) == blocks


def test_detects_corruption_at_large_offset():
    rng = random.Random(5)
    valid_archive = b"".join(
        encode_record({}, rng.randbytes(5000), 6) for _ in range(50)
    )
    # Simulate corruption by flipping one byte.
    corrupt_archive = (
        valid_archive[:150_000]
        + bytes([valid_archive[150_000] ^ 0xFF])
        + valid_archive[150_001:]
    )
    for split_bytes in (3000, 20_000, 70_000, 149_999):
        with pytest.raises(ArchiveError):
            read_in_splits(corrupt_archive, split_bytes)


def test_detects_corruption_for_every_split_size():
    members = [
        encode_record({"WARC-Type": "resource"}, b"block %d" % n, 6) for n in range(3)
    ]
    # Simulate two kinds of corruption: a flipped byte in the middle record, and truncation.
    corrupt_member = members[1][:30] + bytes([members[1][30] ^ 0xFF]) + members[1][31:]
    for archive in (members[0] + corrupt_member + members[2], b"".join(members)[:-5]):
        for split_bytes in range(1, len(archive) + 1):
            with pytest.raises(ArchiveError):
                read_in_splits(archive, split_bytes)


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_round_trip_with_revisits(spark, tmp_path, min_revisit_bytes):
    rng = random.Random(3)
    docs = build_edge_case_documents() + [
        (n, "<p>\r\n\r\n" + generate_text(rng, 80)) for n in range(40)
    ]
    docs += [(n, "<p>common page</p>") for n in range(100, 400)]
    output_dir = tmp_path / "with space"
    num_written = write_warc(
        create_pages_df(spark, docs), output_dir, min_revisit_bytes=min_revisit_bytes
    )
    assert num_written == len(docs)

    expected = Counter()
    for page_id, html in docs:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, other_html in docs
            if n is not None and (other_html or "") == (html or "")
        ]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        page_id_str = None if page_id is None else str(page_id)
        if (
            page_id_str
            and page_id != min(matching_ids)
            and len(payload) >= min_revisit_bytes
        ):
            expected[
                "revisit",
                page_id_str,
                str(min(matching_ids)),
                None,
                len(payload),
                digest,
            ] += 1
        else:
            expected["response", page_id_str, None, payload, len(payload), digest] += 1
    records_df = read_warc(spark, output_dir, split_bytes=15_000)
    assert (
        collect_row_counts(records_df.drop("file", "offset", "url", "fields"))
        == expected
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in output_dir.iterdir()
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n") == len(docs)
        and b"\nWARC-Type: forged" not in decompressed
    )
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, docs), output_dir)


def test_task_retry_does_not_write_duplicates(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            1,
            0,
        ):
            raise OSError("outage made up for the test")

    pages_df = create_pages_df(
        spark, [(page_id, f"page {page_id}") for page_id in range(300)]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        assert (
            write_warc(
                pages_df.mapInArrow(fail_first_attempt, pages_df.schema), tmp_path
            )
            == 300
        )
    assert collect_row_counts(read_warc(spark, tmp_path).select("page_id")) == {
        (str(n),): 1 for n in range(300)
    }


def test_empty_table(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), tmp_path) == 0
    assert read_warc(spark, tmp_path).count() == 0
