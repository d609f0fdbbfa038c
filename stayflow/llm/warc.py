"""Write web pages to gzipped WARC archives, and read archives of any size in parallel.

The reader needs no index. Each task gets a byte range, scans it for the gzip magic bytes, validates
candidates by decoding them, and reads the records that start within the range.

Tasks open archives through PyArrow, so the folder must be accessible to it from every executor:
a shared mount, HDFS or an object store.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, sequence, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from stayflow.llm.frames import (
    broadcast_if_small,
    aggregate_salted_groups,
    with_salt,
    text_or_empty,
)
from stayflow.llm.warc_format import (
    ArchiveError,
    Record,
    encode_record,
    read_records_in_range,
    split_message,
)
from stayflow.operators.joins import lookup_join
from stayflow.sources.files import Folder

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)

# The profile that the WARC standard defines for a revisit of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BUFFER_BYTES = 1 << 22


def write_warc(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 4,
) -> int:
    """Write one record per row to a new or empty ``folder`` and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id is written
    as a response and the others as revisits of it. Null HTML becomes an empty payload. Rows with a
    null id and duplicates of a response row are also written as responses. Spaces and control
    characters in URLs are percent-encoded. Each archive is written to a temporary file and renamed
    when complete, so a retried task leaves no partial or duplicate archive.
    """
    destination = Folder(pages.sparkSession, str(folder))
    if destination.names():
        raise FileExistsError(f"{folder} is not empty")
    rows = with_salt(
        pages.select(
            col(id_col).alias("id"),
            col(url_col).cast("string").alias("url"),
            text_or_empty(html_col).cast("binary").alias("payload"),
            unhex(sha2(text_or_empty(html_col), 256)).alias("digest"),
        )
    )
    originals = aggregate_salted_groups(
        rows.where(length("payload") >= min_revisit_bytes),
        ["digest"],
        original=(F.min, col("id")),
        copies=(F.sum, lit(1)),
    ).where(col("copies") > 1)
    is_revisit = col("id") != col("original")
    records = lookup_join(
        rows, broadcast_if_small(originals), ["digest", "salt"]
    ).select(
        col("id").cast("string"),
        when(is_revisit, col("original").cast("string")).alias("original"),
        "url",
        "payload",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archive, folder=destination.uri(), date=date, level=level
    )
    return (
        records.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 16 << 20) -> DataFrame:
    """Read the ``*.warc.gz`` files at ``path`` into one ``RECORD_SCHEMA`` row per record.

    ``payload`` is the HTTP body, or the entire block for non-HTTP records. A revisit has a null
    payload and reports the length and digest of the payload it refers to. Corrupt records raise
    ``ArchiveError``. A payload that is itself a gzipped archive is read as a single payload,
    regardless of split boundaries.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(str(path))
    )
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where(col("length") > 0).select(
        "path", "length", explode(starts).alias("start")
    )
    partitioned = splits.repartition(max(splits.count(), 1))
    read_partition = partial(_read_splits, split_bytes=split_bytes)
    return partitioned.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = _resolve_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}.draft"
    record_count = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as archive:
        for batch in chain([first_batch], batches):
            for page in zip(*batch.columns):
                archive.write(
                    encode_record(
                        *_build_page_record(*(v.as_py() for v in page), date), level
                    )
                )
            record_count += len(batch)
    fs.move(temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}.warc.gz")
    yield pa.record_batch({"records": [record_count]})


def _build_page_record(
    page_id: str | None,
    original_id: str | None,
    url: str | None,
    payload: bytes,
    date: str,
) -> tuple[dict[str, str | None], bytes]:
    digest = _payload_digest(payload)
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(url) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": _escape_header_value(page_id),
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return fields, http_header + payload
    fields["WARC-Profile"] = _REVISIT_PROFILE
    fields["WARC-Refers-To"] = _record_id(original_id, digest)
    fields["Refers-To-Page-ID"] = _escape_header_value(original_id)
    return fields, http_header


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_split_records(
            split["path"], split["start"], split_bytes, split["length"]
        ):
            rows.append(_record_to_row(split["path"], record))
            buffered_bytes += len(record.block) + record.end - record.offset
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _read_split_records(
    uri: str, start: int, split_bytes: int, file_size: int
) -> Iterator[Record]:
    fs, path = _resolve_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
        try:
            yield from read_records_in_range(
                archive, start, min(start + split_bytes, file_size), file_size
            )
        except ArchiveError as error:
            raise ArchiveError(f"{uri}: {error}") from error


def _record_to_row(uri: str, record: Record) -> dict[str, object]:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        payload = None
        size = int(content_length) if content_length.isdecimal() else None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = _payload_digest(payload)
    return {
        "file": uri,
        "offset": record.offset,
        "record_type": fields.get("warc-type"),
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": fields,
    }


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path.

    Hadoop leaves the path in its URIs unescaped, while PyArrow expects it escaped.
    """
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://"), safe="/:@"))


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _escape_header_value(value: str | None) -> str | None:
    return value and quote(value, safe=punctuation)
