"""Serialise named NumPy arrays into one compressed blob that Spark stores and shuffles as is."""

from __future__ import annotations

import json
from types import SimpleNamespace

import numpy as np
import pyarrow as pa


def pack_arrays(**arrays: np.ndarray) -> bytes:
    """Serialise and compress named arrays.

    Signed integers must be non-negative; they are downcast to the smallest dtype that fits.
    Bytes are grouped by significance because the high bytes of small numbers compress well.
    """
    layout, byte_planes = [], []
    for name, values in arrays.items():
        stored = values
        if values.dtype.kind == "i":
            stored = values.astype(np.min_scalar_type(values.max(initial=0)))
        layout.append((name, len(values), stored.dtype.str, values.dtype.str))
        element_bytes = (
            np.ascontiguousarray(stored).view(np.uint8).reshape(-1, stored.itemsize)
        )
        byte_planes.extend(plane.copy() for plane in element_bytes.T)
    return (
        json.dumps(layout).encode()
        + b"\n"
        + pa.compress(b"".join(byte_planes), "zstd", asbytes=True)
    )


def unpack_arrays(packed: bytes) -> SimpleNamespace:
    """Deserialise packed arrays into a namespace, restoring their original dtypes."""
    header, _, body = packed.partition(b"\n")
    layout = json.loads(header)
    size = sum(
        length * np.dtype(stored_dtype).itemsize
        for _, length, stored_dtype, _ in layout
    )
    byte_planes = np.frombuffer(
        pa.decompress(body, size, "zstd", asbytes=True), np.uint8
    )
    arrays = {}
    for name, length, stored_dtype, original_dtype in layout:
        values = np.empty(length, stored_dtype)
        for plane in values.view(np.uint8).reshape(-1, values.itemsize).T:
            plane[:], byte_planes = byte_planes[:length], byte_planes[length:]
        arrays[name] = values.astype(original_dtype, copy=False)
    return SimpleNamespace(**arrays)


def concatenate(parts: list[SimpleNamespace]) -> SimpleNamespace:
    """Concatenate arrays of the same name across unpacked namespaces."""
    columns = {name: [getattr(part, name) for part in parts] for name in vars(parts[0])}
    return SimpleNamespace(
        **{name: np.concatenate(arrays) for name, arrays in columns.items()}
    )
