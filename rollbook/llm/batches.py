"""Executor-side helpers for accessing raw Arrow buffers and splitting batches into size-limited slices."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their zero-based boundary offsets."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the values between consecutive offsets, without copying ``data``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert element lengths to start offsets, followed by the end offset of the last element."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_batch_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose elements total at most ``max_size``. An oversized element gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop
