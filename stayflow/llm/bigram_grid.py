"""Corpus bigrams as a sparse context-by-word matrix, partitioned into a square grid.

A *block* is a few megabytes of tokenized documents. It sends each distinct bigram and its count to
the *cell* determined by the hashes of the two words. This limits skew: a frequent context is spread
over a row of cells, a frequent word over a column, and a frequent bigram is shuffled once per block.
Cells record each sender's request and respond in the same order, so responses need no keys.

Fanning out from a block to millions of cells would make messages too small to be efficient. Requests
to a fine grid are therefore routed through coarser grids, whose cells merge incoming requests and
forward them the same way a block does.
"""

from __future__ import annotations

from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stayflow.llm.arrays import rebatch_by_bytes, lengths_to_offsets, run_start_mask
from stayflow.llm.packing import concatenate, pack_arrays, unpack_arrays

# Schemas of the rows exchanged between tasks. ``node`` is the id of a block or cell.
REQUEST_SCHEMA = "sender long, lane long, cell long, request binary"
CELL_SCHEMA = "node long, lane long, vocabulary binary, pairs binary, askers binary"
RESPONSE_SCHEMA = "node long, sender long, answer binary"

# Tokenization uses several times the input size in memory, so process a block one slice at a time.
_SLICE_BYTES = 1 << 20


def tokenize(texts: pa.Array, train_mask: np.ndarray) -> bytes:
    """Tokenize texts into a packed block of sorted 64-bit ``words`` hashes and ``tokens`` indices.

    Each text ends with an empty word, which also serves as the context of the next text's first word.
    """
    batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text", _SLICE_BYTES)
    hashes, tokens, lengths = zip(
        *(_tokenize_texts(batch["text"]) for batch in batches)
    )
    words, word_ids = _factorize(np.concatenate(hashes))
    offsets = lengths_to_offsets([len(part) for part in hashes])
    return pack_arrays(
        words=words,
        tokens=np.concatenate(
            [word_ids[start:][local_ids] for start, local_ids in zip(offsets, tokens)]
        ),
        lengths=np.concatenate(lengths),
        learned=train_mask,
    )


def hash_range_index(hashes: np.ndarray, num_ranges: int) -> np.ndarray:
    """Map each word hash to the index of one of ``num_ranges`` equal-width hash ranges."""
    return (hashes >> np.uint64(32)).astype(np.int64) * num_ranges >> 32


def unpack_bigrams(row: pa.Table) -> SimpleNamespace:
    """Return the sorted distinct bigrams of a block or cell, with their training counts.

    ``context`` and ``word`` are indices into the hash arrays ``contexts`` and ``words``.
    """
    if "content" not in row.column_names:
        bigrams = unpack_arrays(row["pairs"][0].as_py())
        bigrams.context = np.cumsum(bigrams.new_context, dtype=np.int32) - 1
        if "vocabulary" in row.column_names:
            vars(bigrams).update(vars(unpack_arrays(row["vocabulary"][0].as_py())))
        return bigrams
    block = unpack_arrays(row["content"][0].as_py())
    vocab_size, block.contexts = len(block.words), block.words
    keys, block.pair_of_token = _factorize(
        np.int64(np.roll(block.tokens, 1)) * vocab_size + block.tokens
    )
    block.context, block.word = np.int32(keys // vocab_size), np.int32(
        keys % vocab_size
    )
    train_bigram_ids = block.pair_of_token[np.repeat(block.learned, block.lengths)]
    block.count = np.bincount(train_bigram_ids, minlength=len(keys))
    return block


def requests(row: pa.Table, side: int) -> pa.Table:
    """Build the requests from a block or coarser cell to the cells of a ``side`` x ``side`` grid."""
    bigrams = unpack_bigrams(row)
    order, cells = _sort_by_cell(bigrams, side)
    header = {"sender": row["node"][0].as_py(), "lane": row["lane"][0].as_py()}
    request_rows = []
    for start, end in pairwise([*np.flatnonzero(run_start_mask(cells)), len(cells)]):
        indices = order[start:end]
        new_context = run_start_mask(bigrams.context[indices])
        words, word = _factorize(bigrams.word[indices])
        request = pack_arrays(
            contexts=bigrams.contexts[bigrams.context[indices[new_context]]],
            words=bigrams.words[words],
            new_context=new_context,
            word=word,
            count=bigrams.count[indices],
        )
        request_rows.append({**header, "cell": int(cells[start]), "request": request})
    return pa.Table.from_pylist(request_rows)


def build_cell(received: pa.Table) -> pa.Table:
    """Merge the requests from all senders into a single cell row."""
    parts = [unpack_arrays(request.as_py()) for request in received["request"]]
    contexts = _sorted_union([part.contexts for part in parts])
    words = _sorted_union([part.words for part in parts])

    def encode_keys(part: SimpleNamespace) -> np.ndarray:
        context = np.searchsorted(contexts, part.contexts)[
            np.cumsum(part.new_context) - 1
        ]
        return context * len(words) + np.searchsorted(words, part.words)[part.word]

    keys, key_indices = _factorize(
        np.concatenate([encode_keys(part) for part in parts])
    )
    sizes = np.array([len(part.count) for part in parts])
    counts = np.zeros(len(keys), np.int64)
    for part, indices in zip(parts, np.split(key_indices, np.cumsum(sizes)[:-1])):
        counts[indices] += part.count
        # Each sender's bigrams are sorted, so delta encoding stores their indices compactly.
        indices[1:] = np.diff(indices)
    new_context = run_start_mask(keys // len(words))
    word = np.int32(keys % len(words))
    row = {
        "node": received["node"][0].as_py(),
        "lane": received["lane"][0].as_py(),
        "vocabulary": pack_arrays(contexts=contexts, words=words),
        "pairs": pack_arrays(new_context=new_context, word=word, count=counts),
        "askers": pack_arrays(
            senders=received["sender"].to_numpy(), sizes=sizes, steps=key_indices
        ),
    }
    return pa.Table.from_pylist([row])


def build_responses(cell: pa.Table, **bigram_values: np.ndarray) -> pa.Table:
    """Build one response per requesting node, containing the values for its bigrams."""
    requesters = unpack_arrays(cell["askers"][0].as_py())
    indices = map(
        np.cumsum, np.split(requesters.steps, np.cumsum(requesters.sizes)[:-1])
    )
    packed = [
        pack_arrays(**{name: bigram_values[name][idx] for name in bigram_values})
        for idx in indices
    ]
    sender = pa.repeat(cell["node"][0], len(packed))
    return pa.table({"node": requesters.senders, "sender": sender, "answer": packed})


def collate_responses(
    bigrams: SimpleNamespace, side: int, received: pa.Table
) -> dict[str, np.ndarray]:
    """Combine the responses to ``requests`` and restore the original bigram order."""
    order, _ = _sort_by_cell(bigrams, side)
    parts = [
        unpack_arrays(response.as_py())
        for response in received.sort_by("sender")["answer"]
    ]
    bigram_values = vars(concatenate(parts))
    for values in bigram_values.values():
        values[order] = values.copy()
    return bigram_values


def _sort_by_cell(bigrams: SimpleNamespace, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the bigrams by cell, and the sorted cell ids."""
    cell_dtype = np.min_scalar_type(side * side)
    rows, columns = (
        hash_range_index(axis, side).astype(cell_dtype)
        for axis in (bigrams.contexts, bigrams.words)
    )
    cells = rows[bigrams.context] * side + columns[bigrams.word]
    order = np.argsort(cells, kind="stable")
    return order, cells[order]


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each token's index into them, and token counts per text."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64)
    return hashes, np.array(encoded.indices), np.array(tokens.value_lengths())


def _sorted_union(parts: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(parts))
    return values[run_start_mask(values)]


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices, with low memory overhead."""
    order = np.argsort(values)
    values = values[order]
    is_run_start = run_start_mask(values)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return values[is_run_start], inverse
