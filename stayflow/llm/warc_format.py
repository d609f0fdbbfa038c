"""Encode and decode WARC 1.1 records as single gzip members, and locate them from any offset."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# A gzip member starts with two magic bytes and the compression method code for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_WARC_MAGIC = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
# Maximum size of a deflate stored block: the longest verbatim run of payload between headers.
_STORED_BYTES = 65_535


class ArchiveError(ValueError):
    """Raised when data cannot be decoded as a valid WARC record."""


class Record(NamedTuple):
    """A decoded record whose gzip member spans ``offset:end``. Field names are lowercase."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(("WARC/1.1", *lines, f"Content-Length: {len(block)}")).encode()
    return zlib.compress(header + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS)


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into header fields and body, skipping the start line."""
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def read_records_in_range(
    archive: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield every record that starts in ``start:end``, reading past ``end`` to finish the last.

    Records just after the range are also validated. The next range's reader cannot distinguish
    leading corrupt records from the middle of a valid one and skips them, so corruption must be
    reported here.
    """
    offset = 0 if start == 0 else _find_first_boundary(archive, start, end, file_size)
    if offset is None:
        return
    while offset < end:
        record = read_record_at(archive, offset)
        yield record
        offset = record.end
    if (invalid_offset := _find_chain_break(archive, offset, file_size)) is not None:
        raise ArchiveError(f"no sound record at byte {invalid_offset}")


def read_record_at(archive: BinaryIO, offset: int) -> Record:
    """Decode the member at ``offset``, validating its gzip header, checksum and WARC framing."""
    archive.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := archive.read(_READ_BYTES)):
            raise ArchiveError(f"the record at byte {offset} is cut short")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise ArchiveError(
                f"no sound gzip member at byte {offset}: {error}"
            ) from error
        if not _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)]):
            raise ArchiveError(f"the gzip member at byte {offset} is not a WARC record")
    fields, body = split_message(bytes(content))
    block = body.removesuffix(_BLANK_LINE)
    if fields.get("content-length") != str(len(block)):
        raise ArchiveError(
            f"the gzip member at byte {offset} is not exactly one WARC record"
        )
    return Record(offset, archive.tell() - len(decompressor.unused_data), fields, block)


def _find_first_boundary(
    archive: BinaryIO, start: int, end: int, file_size: int
) -> int | None:
    """Return the offset of the first record boundary in ``start:end``, or None.

    The magic bytes can also occur by chance or inside payloads, so each candidate is validated.
    """
    resume_offset = start
    for offset in _find_magic_offsets(archive, start, end):
        if (
            offset >= resume_offset
            and (resume_offset := _find_chain_break(archive, offset, file_size)) is None
        ):
            return offset
    return None


def _find_chain_break(archive: BinaryIO, offset: int, file_size: int) -> int | None:
    """Return where consecutive records from ``offset`` fail to decode, or None if they are top-level.

    A payload may itself be an archive, but its nested records cannot run contiguously for more than
    one stored block or reach the end of the file.
    """
    validation_end = min(offset + _STORED_BYTES + 1, file_size)
    while offset < validation_end:
        try:
            offset = read_record_at(archive, offset).end
        except ArchiveError:
            return offset
    return None


def _find_magic_offsets(archive: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1)
        match_index = -1
        while (match_index := chunk.find(GZIP_MAGIC, match_index + 1)) >= 0:
            yield chunk_start + match_index
