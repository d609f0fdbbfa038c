"""Encode a corpus to BPE token ids and decode it back to text, without a shuffle.

Results match the ``tokenizers`` library with no special tokens added or skipped and no truncation
or padding. A special token that appears literally in a text is encoded as that token.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from stayflow.llm.arrays import to_binary_array, rebatch_by_bytes
from stayflow.llm.bpe_codec import Codec
from stayflow.llm.frames import (
    text_or_empty,
    get_column_type,
    configure_arrow_batch_size,
)

# Each distinct word is encoded once per slice, so larger slices are faster, but encoding uses many
# times the slice size in memory.
_SLICE_BYTES = 2 << 20
_DECODED_ROWS = 500


def load_codec(path: str | Path) -> Codec:
    """Load a ``tokenizer.json`` on the driver. The codec is shipped to executors with the tasks."""
    return Codec(json.loads(Path(path).read_bytes()))


def encode(
    docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode each document and return its id and ``token_ids``.

    Null and empty texts produce no tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    schema = "token_ids array<int>"
    return _map_text_batches(
        docs, lambda texts: [codec.encode(texts)], schema, id_col, text_col
    )


def decode(
    encoded: DataFrame, codec: Codec, id_col: str = "doc_id", ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row and return its id and ``text``.

    A null list is treated as empty, and null or unknown token ids are skipped.
    """

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        starts = range(0, len(token_ids), _DECODED_ROWS)
        return pa.concat_arrays(
            [codec.decode(token_ids.slice(i, _DECODED_ROWS)) for i in starts]
        )

    return encoded.select(id_col, decode_udf(ids_col).alias("text"))


def round_trip(
    docs: DataFrame, codec: Codec, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, returning each row's id, ``tokens`` and ``decoded`` text.

    ``tokens`` packs the ids as little-endian uint32, the layout that data loaders memory-map.
    """

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        packed = to_binary_array(
            ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy() * 4
        )
        return [packed.cast(pa.binary()), codec.decode(ids)]

    return _map_text_batches(
        docs, encode_and_decode, "tokens binary, decoded string", id_col, text_col
    )


def _map_text_batches(
    docs: DataFrame,
    transform: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    id_col: str,
    text_col: str,
) -> DataFrame:
    names = [id_col, *(field.split()[0] for field in schema.split(","))]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            yield pa.record_batch([batch["id"], *transform(batch["text"])], names)

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(id_col, make_valid_utf8(text_or_empty(text_col))).toDF(
        "id", "text"
    )
    return texts.mapInArrow(
        process_batches, f"`{id_col}` {get_column_type(texts, 'id')}, {schema}"
    )
